-- The 20 accounts with the most late payment rows (exact counts), ranked.
WITH late AS (
  SELECT sk_id_curr, CAST(count(*) AS DOUBLE) AS approx_late_rows
  FROM fact_collection_event
  WHERE collection_event_flag = 1 AND sk_id_curr IS NOT NULL
  GROUP BY sk_id_curr
)
SELECT CAST(row_number() OVER (ORDER BY approx_late_rows DESC, sk_id_curr) AS INTEGER) AS rank,
       sk_id_curr, approx_late_rows
FROM late
ORDER BY approx_late_rows DESC, sk_id_curr
LIMIT 20
