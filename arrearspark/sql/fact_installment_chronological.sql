-- Payment fact sequenced by due date, lateness, ratio, gap and rolling delays.
WITH base AS (
  SELECT
    sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number, days_instalment,
    days_entry_payment, amt_instalment, amt_payment,
    coalesce(days_entry_payment, days_instalment) AS paid_day,
    CASE WHEN coalesce(days_entry_payment, days_instalment) - days_instalment > 0
         THEN coalesce(days_entry_payment, days_instalment) - days_instalment ELSE 0.0 END AS late_days,
    CASE WHEN amt_instalment > 0 THEN amt_payment / amt_instalment END AS payment_ratio,
    CASE WHEN amt_instalment - amt_payment > 0 THEN amt_instalment - amt_payment ELSE 0.0 END AS payment_gap
  FROM installments_payments
), seq AS (
  SELECT *,
    row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment NULLS FIRST,
      paid_day NULLS FIRST, num_instalment_number NULLS FIRST, sk_id_prev NULLS FIRST,
      num_instalment_version NULLS FIRST, amt_instalment NULLS FIRST, amt_payment NULLS FIRST,
      days_entry_payment NULLS FIRST) AS installment_seq,
    count(*) OVER (PARTITION BY sk_id_curr) AS n_rows
  FROM base
)
SELECT
  sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number, days_instalment,
  days_entry_payment, amt_instalment, amt_payment,
  CAST(installment_seq AS INTEGER) AS installment_seq,
  CAST(late_days AS DOUBLE) AS late_days, payment_ratio, CAST(payment_gap AS DOUBLE) AS payment_gap,
  avg(late_days) OVER (PARTITION BY sk_id_curr ORDER BY installment_seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3_delay,
  avg(late_days) OVER (PARTITION BY sk_id_curr ORDER BY installment_seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_6_delay,
  avg(late_days) OVER (PARTITION BY sk_id_curr ORDER BY installment_seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12_delay,
  CAST(n_rows - installment_seq + 1 AS INTEGER) AS reverse_installment_seq
FROM seq
