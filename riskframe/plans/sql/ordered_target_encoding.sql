-- Smoothed mean target of earlier rows with the same value (customer, time, event order).
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
training AS (
  SELECT e.*, r.target, row_number() OVER () AS rid FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events) e
  JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
)
SELECT customer_id, event_id, target,
  CASE WHEN count(*) OVER (PARTITION BY mcc_code ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN (sum(target) OVER (PARTITION BY mcc_code ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + (SELECT avg(target) FROM training) * 50) / (count(*) OVER (PARTITION BY mcc_code ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 50) END AS mcc_code_ote,
  CASE WHEN count(*) OVER (PARTITION BY event_type_nm ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN (sum(target) OVER (PARTITION BY event_type_nm ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + (SELECT avg(target) FROM training) * 50) / (count(*) OVER (PARTITION BY event_type_nm ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 50) END AS event_type_nm_ote,
  CASE WHEN count(*) OVER (PARTITION BY channel_indicator_type ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN (sum(target) OVER (PARTITION BY channel_indicator_type ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + (SELECT avg(target) FROM training) * 50) / (count(*) OVER (PARTITION BY channel_indicator_type ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 50) END AS channel_indicator_type_ote,
  CASE WHEN count(*) OVER (PARTITION BY pos_cd ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN (sum(target) OVER (PARTITION BY pos_cd ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + (SELECT avg(target) FROM training) * 50) / (count(*) OVER (PARTITION BY pos_cd ORDER BY customer_id, ts NULLS FIRST, event_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 50) END AS pos_cd_ote
FROM training
