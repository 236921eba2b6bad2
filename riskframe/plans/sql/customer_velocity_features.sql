-- Brute force: the previous event (time, event id order) and its inclusive trailing windows.
WITH p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events),
o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS rn,
         lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS prev_ts
  FROM p WHERE ts IS NOT NULL
),
v AS (
  SELECT o.customer_id, o.event_id, o.ts, o.rn, o.prev_ts,
    CAST(count(CASE WHEN w.ts > o.prev_ts - INTERVAL 1 DAY AND w.ts <= o.prev_ts THEN 1 END) AS BIGINT) AS cnt_1d,
    coalesce(CAST(sum(CASE WHEN w.ts > o.prev_ts - INTERVAL 1 DAY AND w.ts <= o.prev_ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE), 0.0) AS sum_1d,
    CAST(sum(CASE WHEN w.ts > o.prev_ts - INTERVAL 1 DAY AND w.ts <= o.prev_ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE) / count(CASE WHEN w.ts > o.prev_ts - INTERVAL 1 DAY AND w.ts <= o.prev_ts THEN w.operaton_amt END) AS mean_1d,
    CAST(count(CASE WHEN w.ts > o.prev_ts - INTERVAL 7 DAY AND w.ts <= o.prev_ts THEN 1 END) AS BIGINT) AS cnt_7d,
    coalesce(CAST(sum(CASE WHEN w.ts > o.prev_ts - INTERVAL 7 DAY AND w.ts <= o.prev_ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE), 0.0) AS sum_7d,
    CAST(sum(CASE WHEN w.ts > o.prev_ts - INTERVAL 7 DAY AND w.ts <= o.prev_ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE) / count(CASE WHEN w.ts > o.prev_ts - INTERVAL 7 DAY AND w.ts <= o.prev_ts THEN w.operaton_amt END) AS mean_7d
  FROM o LEFT JOIN p w ON w.customer_id = o.customer_id AND w.ts IS NOT NULL
                      AND w.ts > o.prev_ts - INTERVAL 7 DAY AND w.ts <= o.prev_ts
  GROUP BY o.customer_id, o.event_id, o.ts, o.rn, o.prev_ts
)
SELECT customer_id, event_id, ts AS event_dttm, CAST(hour(ts) AS TINYINT) AS hour, CAST(isodow(ts) AS TINYINT) AS weekday,
  CAST(coalesce(epoch(ts - prev_ts), 0) AS BIGINT) AS time_diff,
  CAST(coalesce(epoch(ts - prev_ts), 0) < 10 AS TINYINT) AS td_lt_10s,
  CAST(coalesce(epoch(ts - prev_ts), 0) < 60 AS TINYINT) AS td_lt_1m,
  CAST(coalesce(epoch(ts - prev_ts), 0) < 300 AS TINYINT) AS td_lt_5m,
  CAST(coalesce(epoch(ts - prev_ts), 0) < 1800 AS TINYINT) AS td_lt_30m,
  CASE WHEN rn > 1 THEN cnt_1d END AS cnt_1d, CASE WHEN rn > 1 THEN sum_1d END AS sum_1d, CASE WHEN rn > 1 THEN mean_1d END AS mean_1d,
  CASE WHEN rn > 1 THEN cnt_7d END AS cnt_7d, CASE WHEN rn > 1 THEN sum_7d END AS sum_7d, CASE WHEN rn > 1 THEN mean_7d END AS mean_7d
FROM v
UNION ALL
SELECT customer_id, event_id, ts, CAST(NULL AS TINYINT), CAST(NULL AS TINYINT), CAST(NULL AS BIGINT),
  CAST(NULL AS TINYINT), CAST(NULL AS TINYINT), CAST(NULL AS TINYINT), CAST(NULL AS TINYINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM p WHERE ts IS NULL
