-- Columns of the labelled train table (stored columns, then target) and its row count.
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
SELECT c.position, c.column_name, c.data_type, (SELECT CAST(count(*) AS BIGINT) FROM lt) AS n_rows
FROM (VALUES (1, 'customer_id', 'bigint'), (2, 'event_id', 'bigint'), (3, 'event_dttm', 'string'), (4, 'session_id', 'bigint'), (5, 'operaton_amt', 'double'), (6, 'mcc_code', 'string'), (7, 'event_desc', 'int'), (8, 'event_type_nm', 'string'), (9, 'channel_indicator_type', 'int'), (10, 'channel_indicator_sub_type', 'int'), (11, 'currency_iso_cd', 'int'), (12, 'pos_cd', 'int'), (13, 'accept_language', 'string'), (14, 'browser_language', 'string'), (15, 'timezone', 'int'), (16, 'operating_system_type', 'int'), (17, 'device_system_version', 'string'), (18, 'phone_voip_call_state', 'tinyint'), (19, 'web_rdp_connection', 'tinyint'), (20, 'compromised', 'string'), (21, 'developer_tools', 'tinyint'), (22, 'target', 'int')) c(position, column_name, data_type)
