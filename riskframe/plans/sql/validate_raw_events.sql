-- Failed checks per raw row: bad time text, bad rooted flag text, k - 1 rows per group of k copies.
SELECT 'pretrain_events' AS split, customer_id, event_id, 'bad_time' AS reason, event_dttm AS raw_value
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretrain_events) p WHERE event_dttm IS NOT NULL AND ts IS NULL
UNION ALL
SELECT 'pretrain_events', customer_id, event_id, 'bad_compromised', compromised
FROM pretrain_events WHERE compromised IS NOT NULL AND (CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END) IS NULL
UNION ALL
SELECT 'pretrain_events', customer_id, event_id, 'repeated_row', CAST(NULL AS VARCHAR)
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, event_id, event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, compromised, developer_tools) AS k FROM pretrain_events) d WHERE k > 1
UNION ALL
SELECT 'train_events' AS split, customer_id, event_id, 'bad_time' AS reason, event_dttm AS raw_value
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events) p WHERE event_dttm IS NOT NULL AND ts IS NULL
UNION ALL
SELECT 'train_events', customer_id, event_id, 'bad_compromised', compromised
FROM train_events WHERE compromised IS NOT NULL AND (CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END) IS NULL
UNION ALL
SELECT 'train_events', customer_id, event_id, 'repeated_row', CAST(NULL AS VARCHAR)
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, event_id, event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, compromised, developer_tools) AS k FROM train_events) d WHERE k > 1
UNION ALL
SELECT 'pretest_events' AS split, customer_id, event_id, 'bad_time' AS reason, event_dttm AS raw_value
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretest_events) p WHERE event_dttm IS NOT NULL AND ts IS NULL
UNION ALL
SELECT 'pretest_events', customer_id, event_id, 'bad_compromised', compromised
FROM pretest_events WHERE compromised IS NOT NULL AND (CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END) IS NULL
UNION ALL
SELECT 'pretest_events', customer_id, event_id, 'repeated_row', CAST(NULL AS VARCHAR)
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, event_id, event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, compromised, developer_tools) AS k FROM pretest_events) d WHERE k > 1
UNION ALL
SELECT 'test_events' AS split, customer_id, event_id, 'bad_time' AS reason, event_dttm AS raw_value
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM test_events) p WHERE event_dttm IS NOT NULL AND ts IS NULL
UNION ALL
SELECT 'test_events', customer_id, event_id, 'bad_compromised', compromised
FROM test_events WHERE compromised IS NOT NULL AND (CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END) IS NULL
UNION ALL
SELECT 'test_events', customer_id, event_id, 'repeated_row', CAST(NULL AS VARCHAR)
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, event_id, event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, compromised, developer_tools) AS k FROM test_events) d WHERE k > 1
