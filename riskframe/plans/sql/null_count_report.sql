-- Null count and share of every column of the labelled train table.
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
SELECT 'customer_id' AS column_name, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count, (count(*) - count(customer_id)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'event_id' AS column_name, CAST(count(*) - count(event_id) AS BIGINT) AS null_count, (count(*) - count(event_id)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'event_dttm' AS column_name, CAST(count(*) - count(event_dttm) AS BIGINT) AS null_count, (count(*) - count(event_dttm)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'session_id' AS column_name, CAST(count(*) - count(session_id) AS BIGINT) AS null_count, (count(*) - count(session_id)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'operaton_amt' AS column_name, CAST(count(*) - count(operaton_amt) AS BIGINT) AS null_count, (count(*) - count(operaton_amt)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'mcc_code' AS column_name, CAST(count(*) - count(mcc_code) AS BIGINT) AS null_count, (count(*) - count(mcc_code)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'event_desc' AS column_name, CAST(count(*) - count(event_desc) AS BIGINT) AS null_count, (count(*) - count(event_desc)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'event_type_nm' AS column_name, CAST(count(*) - count(event_type_nm) AS BIGINT) AS null_count, (count(*) - count(event_type_nm)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'channel_indicator_type' AS column_name, CAST(count(*) - count(channel_indicator_type) AS BIGINT) AS null_count, (count(*) - count(channel_indicator_type)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'channel_indicator_sub_type' AS column_name, CAST(count(*) - count(channel_indicator_sub_type) AS BIGINT) AS null_count, (count(*) - count(channel_indicator_sub_type)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'currency_iso_cd' AS column_name, CAST(count(*) - count(currency_iso_cd) AS BIGINT) AS null_count, (count(*) - count(currency_iso_cd)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'pos_cd' AS column_name, CAST(count(*) - count(pos_cd) AS BIGINT) AS null_count, (count(*) - count(pos_cd)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'accept_language' AS column_name, CAST(count(*) - count(accept_language) AS BIGINT) AS null_count, (count(*) - count(accept_language)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'browser_language' AS column_name, CAST(count(*) - count(browser_language) AS BIGINT) AS null_count, (count(*) - count(browser_language)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'timezone' AS column_name, CAST(count(*) - count(timezone) AS BIGINT) AS null_count, (count(*) - count(timezone)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'operating_system_type' AS column_name, CAST(count(*) - count(operating_system_type) AS BIGINT) AS null_count, (count(*) - count(operating_system_type)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'device_system_version' AS column_name, CAST(count(*) - count(device_system_version) AS BIGINT) AS null_count, (count(*) - count(device_system_version)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'phone_voip_call_state' AS column_name, CAST(count(*) - count(phone_voip_call_state) AS BIGINT) AS null_count, (count(*) - count(phone_voip_call_state)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'web_rdp_connection' AS column_name, CAST(count(*) - count(web_rdp_connection) AS BIGINT) AS null_count, (count(*) - count(web_rdp_connection)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'compromised' AS column_name, CAST(count(*) - count(compromised) AS BIGINT) AS null_count, (count(*) - count(compromised)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'developer_tools' AS column_name, CAST(count(*) - count(developer_tools) AS BIGINT) AS null_count, (count(*) - count(developer_tools)) / count(*) AS null_share FROM lt
UNION ALL
SELECT 'target' AS column_name, CAST(count(*) - count(target) AS BIGINT) AS null_count, (count(*) - count(target)) / count(*) AS null_share FROM lt
