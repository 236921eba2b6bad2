-- Rows and fraud rate per operation type, ranked by rate (null first), then type.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
lt AS (
  SELECT e.*, r.target FROM train_events e
  LEFT JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
),
g AS (SELECT CAST(event_type_nm AS VARCHAR) AS event_type_nm, CAST(count(*) AS BIGINT) AS len, avg(target) AS fraud_rate FROM (SELECT *, TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts FROM lt) x GROUP BY 1)
SELECT event_type_nm, len, fraud_rate, CAST(row_number() OVER (ORDER BY fraud_rate DESC NULLS FIRST, event_type_nm ASC NULLS FIRST) AS INTEGER) AS position FROM g
