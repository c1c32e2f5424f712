-- Work mix per recommended channel and next best action, for capacity planning.
CREATE OR REPLACE TEMP VIEW channel_action_mix AS
SELECT channel_recommendation,
       next_best_action,
       count(*) AS accounts,
       sum(expected_recovery_value_proxy) AS expected_recovery_value,
       count_if(priority_decile = 1) AS top_decile_accounts
FROM mart_contact_priority
GROUP BY channel_recommendation, next_best_action;
