-- One verdict per labelled event with repeat, conflict and orphan flags.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
)
SELECT r.customer_id, r.event_id, r.target, r.label_dttm, a.n_rows, a.conflicting,
       EXISTS (SELECT 1 FROM train_events e WHERE e.customer_id = r.customer_id AND e.event_id = r.event_id) AS has_event
FROM resolved r JOIN (
  SELECT customer_id, event_id, CAST(count(*) AS BIGINT) AS n_rows, (min(target) = 0 AND max(target) = 1) AS conflicting
  FROM train_labels GROUP BY customer_id, event_id) a
  ON a.customer_id = r.customer_id AND a.event_id = r.event_id
