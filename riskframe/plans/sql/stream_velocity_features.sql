-- Once every test row has arrived: gap and strictly-earlier trailing windows (brute force).
WITH p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM test_events),
o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS rn,
         lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS prev_ts
  FROM p WHERE ts IS NOT NULL
),
v AS (
  SELECT o.customer_id, o.event_id, o.ts, o.prev_ts, o.rn,
    CAST(count(CASE WHEN w.ts > o.ts - INTERVAL 1 DAY AND w.ts < o.ts THEN 1 END) AS BIGINT) AS cnt_1d,
    coalesce(CAST(sum(CASE WHEN w.ts > o.ts - INTERVAL 1 DAY AND w.ts < o.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE), 0.0) AS sum_1d,
    CAST(sum(CASE WHEN w.ts > o.ts - INTERVAL 1 DAY AND w.ts < o.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE) / count(CASE WHEN w.ts > o.ts - INTERVAL 1 DAY AND w.ts < o.ts THEN w.operaton_amt END) AS mean_1d,
    CAST(count(CASE WHEN w.ts > o.ts - INTERVAL 7 DAY AND w.ts < o.ts THEN 1 END) AS BIGINT) AS cnt_7d,
    coalesce(CAST(sum(CASE WHEN w.ts > o.ts - INTERVAL 7 DAY AND w.ts < o.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE), 0.0) AS sum_7d,
    CAST(sum(CASE WHEN w.ts > o.ts - INTERVAL 7 DAY AND w.ts < o.ts THEN CAST(w.operaton_amt AS DECIMAL(38,2)) END) AS DOUBLE) / count(CASE WHEN w.ts > o.ts - INTERVAL 7 DAY AND w.ts < o.ts THEN w.operaton_amt END) AS mean_7d
  FROM o LEFT JOIN p w ON w.customer_id = o.customer_id AND w.ts IS NOT NULL
                      AND w.ts > o.ts - INTERVAL 7 DAY AND w.ts < o.ts
  GROUP BY o.customer_id, o.event_id, o.ts, o.prev_ts, o.rn
)
SELECT customer_id, event_id, ts AS event_dttm, CAST(coalesce(epoch(ts - prev_ts), 0) AS BIGINT) AS time_diff,
  cnt_1d, sum_1d, mean_1d, cnt_7d, sum_7d, mean_7d
FROM v
UNION ALL
SELECT customer_id, event_id, ts, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p WHERE ts IS NULL
