-- Rows, labelled rows, fraud rows and fraud rate per value of each encoded category column.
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
SELECT 'mcc_code' AS column_name, CAST(mcc_code AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY mcc_code
UNION ALL
SELECT 'event_desc' AS column_name, CAST(event_desc AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY event_desc
UNION ALL
SELECT 'event_type_nm' AS column_name, CAST(event_type_nm AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY event_type_nm
UNION ALL
SELECT 'channel_indicator_type' AS column_name, CAST(channel_indicator_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY channel_indicator_type
UNION ALL
SELECT 'channel_indicator_sub_type' AS column_name, CAST(channel_indicator_sub_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY channel_indicator_sub_type
UNION ALL
SELECT 'currency_iso_cd' AS column_name, CAST(currency_iso_cd AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY currency_iso_cd
UNION ALL
SELECT 'pos_cd' AS column_name, CAST(pos_cd AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY pos_cd
UNION ALL
SELECT 'accept_language' AS column_name, CAST(accept_language AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY accept_language
UNION ALL
SELECT 'browser_language' AS column_name, CAST(browser_language AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY browser_language
UNION ALL
SELECT 'timezone' AS column_name, CAST(timezone AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY timezone
UNION ALL
SELECT 'operating_system_type' AS column_name, CAST(operating_system_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS len, CAST(count(target) AS BIGINT) AS labelled,
  CAST(count(CASE WHEN target = 1 THEN 1 END) AS BIGINT) AS n_fraud,
  CASE WHEN count(target) > 0 THEN count(CASE WHEN target = 1 THEN 1 END) / count(target) END AS fraud_rate
FROM lt GROUP BY operating_system_type
