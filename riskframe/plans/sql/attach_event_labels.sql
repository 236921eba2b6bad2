-- Every train event with its resolved verdict.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
)
SELECT e.customer_id, e.event_id, r.target, r.label_dttm
FROM train_events e LEFT JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
