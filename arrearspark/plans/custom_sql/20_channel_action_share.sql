-- Each channel and action's share of the queue's accounts and expected value.
SELECT channel_recommendation,
       next_best_action,
       accounts,
       expected_recovery_value,
       top_decile_accounts,
       accounts / sum(accounts) OVER () AS account_share,
       expected_recovery_value / sum(expected_recovery_value) OVER () AS value_share
FROM channel_action_mix
ORDER BY expected_recovery_value DESC, channel_recommendation, next_best_action;
