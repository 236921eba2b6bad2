-- Fitted counts and rarity flags on every pretest row; null and unseen keys get null and 0.
WITH fit AS (
  SELECT *, CAST(hour(ts) AS TINYINT) AS hour FROM (
    SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretrain_events
    UNION ALL BY NAME SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events
    UNION ALL BY NAME SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretest_events) u
),
tables AS (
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
),
thr AS (
  SELECT table_name, n_keys, freq AS threshold FROM (
    SELECT table_name, freq, count(*) OVER (PARTITION BY table_name) AS n_keys,
           row_number() OVER (PARTITION BY table_name ORDER BY freq) - 1 AS pos
    FROM tables) r
  WHERE pos = ((n_keys - 1) + 10) // 20
),
e AS (SELECT *, CAST(hour(ts) AS TINYINT) AS hour FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM pretest_events) p)
SELECT e.customer_id, e.event_id,
  CAST(f0.c AS BIGINT) AS mcc_freq,
  CAST(f1.c AS BIGINT) AS event_desc_freq,
  CAST(f2.c AS BIGINT) AS event_type_freq,
  CAST(f3.c AS BIGINT) AS channel_freq,
  CAST(f4.c AS BIGINT) AS subchannel_freq,
  CAST(f5.c AS BIGINT) AS currency_freq,
  CAST(f6.c AS BIGINT) AS pos_freq,
  CAST(f7.c AS BIGINT) AS accept_lang_freq,
  CAST(f8.c AS BIGINT) AS browser_lang_freq,
  CAST(f9.c AS BIGINT) AS timezone_freq,
  CAST(f10.c AS BIGINT) AS os_freq,
  CAST(f11.c AS BIGINT) AS event_type_hour_freq,
  CAST(f12.c AS BIGINT) AS mcc_channel_freq,
  CAST(f13.c AS BIGINT) AS mcc_timezone_freq,
  CAST(f14.c AS BIGINT) AS os_channel_freq,
  CAST(f15.c AS BIGINT) AS mcc_currency_freq,
  CAST(coalesce(f0.rare, false) AS INTEGER) AS mcc_code_is_rare,
  CAST(coalesce(f1.rare, false) AS INTEGER) AS event_desc_is_rare,
  CAST(coalesce(f2.rare, false) AS INTEGER) AS event_type_nm_is_rare,
  CAST(coalesce(f3.rare, false) AS INTEGER) AS channel_indicator_type_is_rare,
  CAST(coalesce(f4.rare, false) AS INTEGER) AS channel_indicator_sub_type_is_rare,
  CAST(coalesce(f5.rare, false) AS INTEGER) AS currency_iso_cd_is_rare,
  CAST(coalesce(f6.rare, false) AS INTEGER) AS pos_cd_is_rare,
  CAST(coalesce(f7.rare, false) AS INTEGER) AS accept_language_is_rare,
  CAST(coalesce(f8.rare, false) AS INTEGER) AS browser_language_is_rare,
  CAST(coalesce(f9.rare, false) AS INTEGER) AS timezone_is_rare,
  CAST(coalesce(f10.rare, false) AS INTEGER) AS operating_system_type_is_rare,
  CAST(coalesce(f11.rare, false) AS INTEGER) AS event_type_nm_hour_is_rare,
  CAST(coalesce(f12.rare, false) AS INTEGER) AS mcc_code_channel_indicator_type_is_rare,
  CAST(coalesce(f13.rare, false) AS INTEGER) AS mcc_code_timezone_is_rare,
  CAST(coalesce(f14.rare, false) AS INTEGER) AS operating_system_type_channel_indicator_type_is_rare,
  CAST(coalesce(f15.rare, false) AS INTEGER) AS mcc_code_currency_iso_cd_is_rare
FROM e
  LEFT JOIN (SELECT mcc_code, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'mcc_freq') thr GROUP BY mcc_code) f0 ON f0.mcc_code = e.mcc_code
  LEFT JOIN (SELECT event_desc, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'event_desc_freq') thr GROUP BY event_desc) f1 ON f1.event_desc = e.event_desc
  LEFT JOIN (SELECT event_type_nm, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'event_type_freq') thr GROUP BY event_type_nm) f2 ON f2.event_type_nm = e.event_type_nm
  LEFT JOIN (SELECT channel_indicator_type, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'channel_freq') thr GROUP BY channel_indicator_type) f3 ON f3.channel_indicator_type = e.channel_indicator_type
  LEFT JOIN (SELECT channel_indicator_sub_type, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'subchannel_freq') thr GROUP BY channel_indicator_sub_type) f4 ON f4.channel_indicator_sub_type = e.channel_indicator_sub_type
  LEFT JOIN (SELECT currency_iso_cd, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'currency_freq') thr GROUP BY currency_iso_cd) f5 ON f5.currency_iso_cd = e.currency_iso_cd
  LEFT JOIN (SELECT pos_cd, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'pos_freq') thr GROUP BY pos_cd) f6 ON f6.pos_cd = e.pos_cd
  LEFT JOIN (SELECT accept_language, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'accept_lang_freq') thr GROUP BY accept_language) f7 ON f7.accept_language = e.accept_language
  LEFT JOIN (SELECT browser_language, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'browser_lang_freq') thr GROUP BY browser_language) f8 ON f8.browser_language = e.browser_language
  LEFT JOIN (SELECT timezone, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'timezone_freq') thr GROUP BY timezone) f9 ON f9.timezone = e.timezone
  LEFT JOIN (SELECT operating_system_type, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'os_freq') thr GROUP BY operating_system_type) f10 ON f10.operating_system_type = e.operating_system_type
  LEFT JOIN (SELECT event_type_nm, hour, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'event_type_hour_freq') thr GROUP BY event_type_nm, hour) f11 ON f11.event_type_nm = e.event_type_nm AND f11.hour = e.hour
  LEFT JOIN (SELECT mcc_code, channel_indicator_type, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'mcc_channel_freq') thr GROUP BY mcc_code, channel_indicator_type) f12 ON f12.mcc_code = e.mcc_code AND f12.channel_indicator_type = e.channel_indicator_type
  LEFT JOIN (SELECT mcc_code, timezone, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'mcc_timezone_freq') thr GROUP BY mcc_code, timezone) f13 ON f13.mcc_code = e.mcc_code AND f13.timezone = e.timezone
  LEFT JOIN (SELECT operating_system_type, channel_indicator_type, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'os_channel_freq') thr GROUP BY operating_system_type, channel_indicator_type) f14 ON f14.operating_system_type = e.operating_system_type AND f14.channel_indicator_type = e.channel_indicator_type
  LEFT JOIN (SELECT mcc_code, currency_iso_cd, count(*) AS c, count(*) < max(thr.threshold) AS rare FROM fit, (SELECT threshold FROM thr WHERE table_name = 'mcc_currency_freq') thr GROUP BY mcc_code, currency_iso_cd) f15 ON f15.mcc_code = e.mcc_code AND f15.currency_iso_cd = e.currency_iso_cd
