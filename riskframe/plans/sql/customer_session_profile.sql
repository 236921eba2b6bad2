-- Per customer: event-weighted mean and maximum of its sessions' sizes and amount sums.
WITH s AS (
  SELECT session_id, count(*) AS session_num_events, CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) AS session_sum_amt
  FROM train_events GROUP BY session_id
),
rs AS (SELECT e.*, s.session_num_events, s.session_sum_amt FROM train_events e JOIN s ON s.session_id IS NOT DISTINCT FROM e.session_id)
SELECT customer_id,
  avg(session_num_events) AS cust_avg_num_events_per_session, CAST(max(session_num_events) AS BIGINT) AS cust_max_num_events_per_session,
  avg(session_sum_amt) AS cust_avg_sum_amt_per_session, max(session_sum_amt) AS cust_max_sum_amt_per_session
FROM rs GROUP BY customer_id
