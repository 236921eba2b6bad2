-- Every raw row of the four splits, time parsed strictly, rooted flag cast leniently.
SELECT 'pretrain_events' AS split, customer_id, event_id, ts AS event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END AS compromised, developer_tools
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretrain_events) p
UNION ALL
SELECT 'train_events' AS split, customer_id, event_id, ts AS event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END AS compromised, developer_tools
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events) p
UNION ALL
SELECT 'pretest_events' AS split, customer_id, event_id, ts AS event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END AS compromised, developer_tools
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretest_events) p
UNION ALL
SELECT 'test_events' AS split, customer_id, event_id, ts AS event_dttm, session_id, operaton_amt, mcc_code, event_desc, event_type_nm, channel_indicator_type, channel_indicator_sub_type, currency_iso_cd, pos_cd, accept_language, browser_language, timezone, operating_system_type, device_system_version, phone_voip_call_state, web_rdp_connection, CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END AS compromised, developer_tools
FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM test_events) p
