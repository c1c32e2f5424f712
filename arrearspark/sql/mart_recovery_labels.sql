-- Per account collections scope, proxy recovery label, delinquency bucket and label reason.
SELECT
  sk_id_curr,
  CAST(CASE WHEN installment_late_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS collections_scope_flag,
  CAST(CASE WHEN installment_late_count = 0 THEN NULL
       WHEN installment_late_ratio <= 0.10 AND installment_max_delay_days <= 30
            AND coalesce(installment_recent_3_delay_avg, 0) <= 5 THEN 1
       WHEN installment_late_ratio <= 0.25 AND installment_max_delay_days <= 60
            AND coalesce(installment_recent_6_delay_avg, 0) <= 10 THEN 1
       ELSE 0 END AS INTEGER) AS proxy_recovery_label,
  CASE WHEN installment_late_count = 0 THEN 'not_in_collections_scope'
       WHEN installment_max_delay_days <= 30 THEN 'short_delinquency'
       WHEN installment_max_delay_days <= 60 THEN 'medium_delinquency'
       WHEN installment_max_delay_days <= 90 THEN 'severe_delinquency'
       ELSE 'critical_delinquency' END AS delinquency_age_bucket,
  CASE WHEN installment_late_count = 0 THEN 'good_standing'
       WHEN installment_late_ratio <= 0.10 AND installment_max_delay_days <= 30 THEN 'likely_recovered'
       WHEN installment_late_ratio <= 0.25 AND installment_max_delay_days <= 60 THEN 'partially_recovered'
       ELSE 'not_recovered' END AS recovery_label_reason
FROM mart_installment_behavior
