-- Mean and median of non-null amounts per target value.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
lt AS (
  SELECT e.*, r.target FROM train_events e
  LEFT JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
)
SELECT target, CAST(count(*) AS BIGINT) AS n_rows, avg(operaton_amt) AS mean_amt, median(operaton_amt) AS median_amt FROM lt GROUP BY target
