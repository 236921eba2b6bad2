-- Per customer: events and mean, sample deviation and maximum of the zero-filled amount.
SELECT customer_id,
  CAST(count(*) AS BIGINT) AS num_events,
  CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS mean_amt,
  stddev_samp(coalesce(operaton_amt, 0)) AS std_amt,
  max(coalesce(operaton_amt, 0)) AS max_amt
FROM train_events GROUP BY customer_id
