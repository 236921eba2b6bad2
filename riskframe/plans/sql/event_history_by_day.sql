-- One row per event of all deliveries; the last delivery's row counts.
WITH delivered AS (
  SELECT 0 AS place, 'pretrain_events' AS split, TIMESTAMP '2025-01-01 00:00:00' AS starts, customer_id, event_id, event_dttm FROM pretrain_events
  UNION ALL SELECT 1 AS place, 'train_events' AS split, TIMESTAMP '2025-02-01 00:00:00' AS starts, customer_id, event_id, event_dttm FROM train_events
  UNION ALL SELECT 2 AS place, 'pretest_events' AS split, TIMESTAMP '2025-03-16 00:00:00' AS starts, customer_id, event_id, event_dttm FROM pretest_events
  UNION ALL SELECT 3 AS place, 'test_events' AS split, TIMESTAMP '2025-04-01 00:00:00' AS starts, customer_id, event_id, event_dttm FROM test_events
), parsed AS (
  SELECT place, split, starts, customer_id, event_id,
    TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM delivered
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, event_id) AS n_rows,
    row_number() OVER (PARTITION BY customer_id, event_id ORDER BY place DESC, ts DESC NULLS LAST) AS choice
  FROM parsed
)
SELECT customer_id, event_id, ts AS event_dttm, CAST(ts AS DATE) AS event_day, split, ts < starts AS late, n_rows
FROM ranked WHERE choice = 1
