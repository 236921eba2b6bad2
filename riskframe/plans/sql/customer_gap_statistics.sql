-- Per-customer gap statistics; customers whose times are all unknown get nulls.
WITH p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events),
seq AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS d
  FROM p WHERE ts IS NOT NULL
),
g AS (
  SELECT customer_id, event_id, ts, CAST(coalesce(epoch(d), 0) AS BIGINT) AS time_diff, CAST(epoch(d) AS BIGINT) AS gap
  FROM seq
)
SELECT c.customer_id, CAST(count(g.time_diff) AS BIGINT) AS n_gaps, avg(g.time_diff) AS mean_time_diff,
       median(g.time_diff) AS median_time_diff, CAST(max(g.time_diff) AS BIGINT) AS max_time_diff
FROM (SELECT DISTINCT customer_id FROM train_events) c LEFT JOIN g ON g.customer_id = c.customer_id
GROUP BY c.customer_id
