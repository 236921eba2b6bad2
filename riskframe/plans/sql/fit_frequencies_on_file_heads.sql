-- The sixteen tables on the first 1,000,000 stored rows of each fit split.
WITH fit AS (
  SELECT *, CAST(hour(ts) AS TINYINT) AS hour FROM (
    (SELECT * FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretrain_events) h QUALIFY row_number() OVER () <= 1000000)
    UNION ALL BY NAME (SELECT * FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events) h QUALIFY row_number() OVER () <= 1000000)
    UNION ALL BY NAME (SELECT * FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretest_events) h QUALIFY row_number() OVER () <= 1000000)) u
)
SELECT 'mcc_freq' AS table_name, CAST(mcc_code AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY mcc_code
UNION ALL
SELECT 'event_desc_freq' AS table_name, CAST(event_desc AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY event_desc
UNION ALL
SELECT 'event_type_freq' AS table_name, CAST(event_type_nm AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY event_type_nm
UNION ALL
SELECT 'channel_freq' AS table_name, CAST(channel_indicator_type AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY channel_indicator_type
UNION ALL
SELECT 'subchannel_freq' AS table_name, CAST(channel_indicator_sub_type AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY channel_indicator_sub_type
UNION ALL
SELECT 'currency_freq' AS table_name, CAST(currency_iso_cd AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY currency_iso_cd
UNION ALL
SELECT 'pos_freq' AS table_name, CAST(pos_cd AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY pos_cd
UNION ALL
SELECT 'accept_lang_freq' AS table_name, CAST(accept_language AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY accept_language
UNION ALL
SELECT 'browser_lang_freq' AS table_name, CAST(browser_language AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY browser_language
UNION ALL
SELECT 'timezone_freq' AS table_name, CAST(timezone AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY timezone
UNION ALL
SELECT 'os_freq' AS table_name, CAST(operating_system_type AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY operating_system_type
UNION ALL
SELECT 'event_type_hour_freq' AS table_name, CAST(event_type_nm AS VARCHAR) AS key1, CAST(hour AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY event_type_nm, hour
UNION ALL
SELECT 'mcc_channel_freq' AS table_name, CAST(mcc_code AS VARCHAR) AS key1, CAST(channel_indicator_type AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY mcc_code, channel_indicator_type
UNION ALL
SELECT 'mcc_timezone_freq' AS table_name, CAST(mcc_code AS VARCHAR) AS key1, CAST(timezone AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY mcc_code, timezone
UNION ALL
SELECT 'os_channel_freq' AS table_name, CAST(operating_system_type AS VARCHAR) AS key1, CAST(channel_indicator_type AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY operating_system_type, channel_indicator_type
UNION ALL
SELECT 'mcc_currency_freq' AS table_name, CAST(mcc_code AS VARCHAR) AS key1, CAST(currency_iso_cd AS VARCHAR) AS key2, CAST(count(*) AS BIGINT) AS freq FROM fit GROUP BY mcc_code, currency_iso_cd
