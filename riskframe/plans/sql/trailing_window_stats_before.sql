-- Brute force: each row joined with its customer's rows in (t - p, t).
WITH p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events),
r AS (SELECT *, row_number() OVER () AS rid FROM p)
SELECT r.customer_id, r.event_id, r.ts AS event_dttm,
  CAST(count(CASE WHEN w.ts > r.ts - INTERVAL 1 DAY AND w.ts < r.ts THEN 1 END) AS BIGINT) AS cnt_1d,
  coalesce(CAST(sum(CASE WHEN w.ts > r.ts - INTERVAL 1 DAY AND w.ts < r.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE), 0.0) AS sum_1d,
  CAST(sum(CASE WHEN w.ts > r.ts - INTERVAL 1 DAY AND w.ts < r.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE) / count(CASE WHEN w.ts > r.ts - INTERVAL 1 DAY AND w.ts < r.ts THEN w.operaton_amt END) AS mean_1d,
  CAST(count(CASE WHEN w.ts > r.ts - INTERVAL 7 DAY AND w.ts < r.ts THEN 1 END) AS BIGINT) AS cnt_7d,
  coalesce(CAST(sum(CASE WHEN w.ts > r.ts - INTERVAL 7 DAY AND w.ts < r.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE), 0.0) AS sum_7d,
  CAST(sum(CASE WHEN w.ts > r.ts - INTERVAL 7 DAY AND w.ts < r.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE) / count(CASE WHEN w.ts > r.ts - INTERVAL 7 DAY AND w.ts < r.ts THEN w.operaton_amt END) AS mean_7d
FROM r JOIN p w ON w.customer_id = r.customer_id AND w.ts IS NOT NULL AND w.ts > r.ts - INTERVAL 7 DAY AND w.ts <= r.ts
WHERE r.ts IS NOT NULL
GROUP BY r.rid, r.customer_id, r.event_id, r.ts
UNION ALL
SELECT customer_id, event_id, ts, NULL AS cnt_1d, NULL AS sum_1d, NULL AS mean_1d, NULL AS cnt_7d, NULL AS sum_7d, NULL AS mean_7d FROM p WHERE ts IS NULL
