-- Seconds from event to verdict, per target value.
WITH times AS (
  SELECT customer_id, event_id, max(TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP)) AS ts
  FROM train_events GROUP BY customer_id, event_id
), verdicts AS (
  SELECT DISTINCT customer_id, event_id, target, label_dttm FROM train_labels
), delays AS (
  SELECT v.target, CAST(trunc((epoch_us(v.label_dttm) - epoch_us(t.ts)) / 1000000) AS BIGINT) AS delay
  FROM verdicts v LEFT JOIN times t ON v.customer_id = t.customer_id AND v.event_id = t.event_id
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY delay NULLS LAST) - 1 AS place, count(delay) OVER (PARTITION BY target) AS n_labels
  FROM delays
)
SELECT target, count(delay) AS n_labels, count(*) - count(delay) AS n_no_delay, avg(delay) AS mean_delay, min(delay) AS min_delay,
  max(delay) FILTER (place = ((n_labels - 1) * 50 + 50) // 100) AS p50_delay,
  max(delay) FILTER (place = ((n_labels - 1) * 90 + 50) // 100) AS p90_delay,
  max(delay) FILTER (place = ((n_labels - 1) * 95 + 50) // 100) AS p95_delay,
  max(delay) FILTER (place = ((n_labels - 1) * 99 + 50) // 100) AS p99_delay,
  max(delay) AS max_delay
FROM placed GROUP BY target
