-- Who to contact first from payments and applications alone: the 20 highest-priority late accounts.
WITH slice AS (
  SELECT
    ib.sk_id_curr, ib.installment_max_delay_days,
    CAST(CASE WHEN ib.installment_late_count = 0 THEN 0.84
         WHEN ib.installment_late_ratio <= 0.10 THEN 0.76
         WHEN ib.installment_max_delay_days <= 30 THEN 0.62
         ELSE 0.42 END AS DOUBLE) AS recovery_propensity_baseline,
    CAST(CASE WHEN coalesce(ib.installment_outstanding_balance_proxy, 0) > 0 THEN ib.installment_outstanding_balance_proxy
         ELSE coalesce(dl.loan_amount, 0) END AS DOUBLE) AS outstanding_balance_proxy
  FROM mart_installment_behavior ib
  JOIN mart_recovery_labels rl ON ib.sk_id_curr = rl.sk_id_curr
  JOIN dim_loan dl ON ib.sk_id_curr = dl.sk_id_curr
  WHERE rl.proxy_recovery_label IS NOT NULL
), valued AS (
  SELECT *,
    outstanding_balance_proxy * recovery_propensity_baseline AS expected_recovery_value_proxy,
    outstanding_balance_proxy * recovery_propensity_baseline
      * (1.0 + coalesce(installment_max_delay_days, 0) / 90.0) AS priority_score_baseline
  FROM slice
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY priority_score_baseline DESC,
    expected_recovery_value_proxy DESC, installment_max_delay_days DESC, sk_id_curr ASC) AS rk
  FROM valued
)
SELECT CAST(rk AS BIGINT) AS priority_rank, sk_id_curr, recovery_propensity_baseline,
       expected_recovery_value_proxy, priority_score_baseline, installment_max_delay_days
FROM ranked WHERE rk <= 20 ORDER BY rk
