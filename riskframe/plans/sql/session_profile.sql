-- One row per session id (null ids pooled): counts, amounts, duration, mean gap, diversity.
WITH p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events),
g AS (
  SELECT *, coalesce(epoch(ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, event_id)), 0) AS time_diff FROM p WHERE ts IS NOT NULL
  UNION ALL
  SELECT *, NULL FROM p WHERE ts IS NULL
)
SELECT session_id,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers,
  CAST(count(*) AS BIGINT) AS session_num_events,
  CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) AS session_sum_amt,
  CAST(sum(CAST(coalesce(operaton_amt, 0) AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS session_mean_amt,
  median(coalesce(operaton_amt, 0)) AS session_median_amt,
  max(coalesce(operaton_amt, 0)) AS session_max_amt,
  CAST(epoch(max(ts) - min(ts)) AS BIGINT) AS session_duration,
  avg(time_diff) AS session_avg_time_diff,
  CAST(count(DISTINCT event_type_nm) + max(CAST(event_type_nm IS NULL AS INTEGER)) AS BIGINT) AS session_unique_event_types,
  CAST(count(DISTINCT channel_indicator_type) + max(CAST(channel_indicator_type IS NULL AS INTEGER)) AS BIGINT) AS session_unique_channel_types,
  CAST(count(DISTINCT operating_system_type) + max(CAST(operating_system_type IS NULL AS INTEGER)) AS BIGINT) AS session_unique_os_types
FROM g GROUP BY session_id
