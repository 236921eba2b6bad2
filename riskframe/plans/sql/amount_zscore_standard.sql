-- The amount against its customer's profile, as written and standard, and ln(1 + amount).
WITH c AS (SELECT customer_id,
  CAST(count(*) AS BIGINT) AS num_events,
  CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS mean_amt,
  stddev_samp(coalesce(operaton_amt, 0)) AS std_amt,
  max(coalesce(operaton_amt, 0)) AS max_amt
FROM train_events GROUP BY customer_id)
SELECT e.customer_id, e.event_id, coalesce(e.operaton_amt, 0) AS amt, c.mean_amt, c.std_amt,
  coalesce(e.operaton_amt, 0) - c.mean_amt / (c.std_amt + 0.000001) AS amt_zscore,
  (coalesce(e.operaton_amt, 0) - c.mean_amt) / (c.std_amt + 0.000001) AS amt_zscore_standard,
  CASE WHEN e.operaton_amt > -1 THEN ln(1 + e.operaton_amt) END AS log_amt
FROM train_events e JOIN c ON c.customer_id = e.customer_id
