-- Per account stress rates over its newest months: the smallest index and the next older ones.
WITH rated AS (
  SELECT *,
    avg(CASE WHEN stress_flag_count > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY sk_id_curr ORDER BY snapshot_month_index ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS rate_3,
    avg(CASE WHEN stress_flag_count > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY sk_id_curr ORDER BY snapshot_month_index ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS rate_6,
    avg(CASE WHEN stress_flag_count > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY sk_id_curr ORDER BY snapshot_month_index ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS rate_12,
    row_number() OVER (PARTITION BY sk_id_curr ORDER BY snapshot_month_index) AS from_start
  FROM fact_account_monthly_snapshot
)
SELECT
  sk_id_curr,
  CAST(rate_3 AS DOUBLE) AS monthly_recent_3_stress_rate,
  CAST(rate_6 AS DOUBLE) AS monthly_recent_6_stress_rate,
  CAST(rate_12 AS DOUBLE) AS monthly_recent_12_stress_rate,
  CAST(rate_3 - rate_12 AS DOUBLE) AS monthly_stress_trend
FROM rated
WHERE from_start = 1
