-- Mean and median gap per target value; a customer's first event and unknown times have no gap.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events),
rows AS (
  SELECT customer_id, event_id, epoch(ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, event_id)) AS gap
  FROM p WHERE ts IS NOT NULL
  UNION ALL
  SELECT customer_id, event_id, NULL FROM p WHERE ts IS NULL
)
SELECT r.target, CAST(count(gap) AS BIGINT) AS n_gaps, avg(gap) AS mean_time_diff, median(gap) AS median_time_diff
FROM rows a LEFT JOIN resolved r ON a.customer_id = r.customer_id AND a.event_id = r.event_id
GROUP BY r.target
