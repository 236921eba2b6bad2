-- One row per customer: span, amount and session profile, label history.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
s AS (
  SELECT session_id, count(*) AS session_num_events, CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) AS session_sum_amt
  FROM train_events GROUP BY session_id
),
rs AS (SELECT e.*, s.session_num_events, s.session_sum_amt FROM train_events e JOIN s ON s.session_id IS NOT DISTINCT FROM e.session_id),
x AS (
  SELECT rs.*, r.target,
         TRY_CAST(regexp_extract(rs.event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(rs.event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM rs LEFT JOIN resolved r ON r.customer_id = rs.customer_id AND r.event_id = rs.event_id
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS num_events, min(ts) AS first_event_dttm, max(ts) AS last_event_dttm,
  CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS mean_amt,
  stddev_samp(coalesce(operaton_amt, 0)) AS std_amt, max(coalesce(operaton_amt, 0)) AS max_amt,
  avg(session_num_events) AS cust_avg_num_events_per_session, CAST(max(session_num_events) AS BIGINT) AS cust_max_num_events_per_session,
  CAST(count(target) AS BIGINT) AS labelled_events, CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS fraud_count
FROM x GROUP BY customer_id
