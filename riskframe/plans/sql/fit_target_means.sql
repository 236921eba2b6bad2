-- Plain target mean per value of the four encoded columns, and the prior.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
training AS (
  SELECT e.*, r.target FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events) e
  JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
)
SELECT 'mcc_code' AS column_name, CAST(mcc_code AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud, avg(target) AS te FROM training GROUP BY mcc_code
UNION ALL
SELECT 'event_type_nm' AS column_name, CAST(event_type_nm AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud, avg(target) AS te FROM training GROUP BY event_type_nm
UNION ALL
SELECT 'channel_indicator_type' AS column_name, CAST(channel_indicator_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud, avg(target) AS te FROM training GROUP BY channel_indicator_type
UNION ALL
SELECT 'pos_cd' AS column_name, CAST(pos_cd AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud, avg(target) AS te FROM training GROUP BY pos_cd
UNION ALL
SELECT '__prior__', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT), avg(target) FROM training
