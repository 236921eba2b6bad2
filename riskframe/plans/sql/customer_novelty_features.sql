-- Brute force: each train event joined with all earlier events of its customer.
WITH h AS (
  SELECT *, row_number() OVER () AS rid,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM (SELECT true AS train, * FROM train_events UNION ALL SELECT false, * FROM pretrain_events))
SELECT e.customer_id, e.event_id, e.ts AS event_dttm,
       CASE WHEN e.ts IS NOT NULL THEN count(p.rid) END AS prior_events,
       CASE WHEN e.ts IS NOT NULL AND e.mcc_code IS NOT NULL THEN count(*) FILTER (p.mcc_code = e.mcc_code) END AS mcc_code_prior,
       CASE WHEN e.ts IS NOT NULL AND e.channel_indicator_type IS NOT NULL THEN count(*) FILTER (p.channel_indicator_type = e.channel_indicator_type) END AS channel_indicator_type_prior,
       CASE WHEN e.ts IS NOT NULL AND e.operating_system_type IS NOT NULL THEN count(*) FILTER (p.operating_system_type = e.operating_system_type) END AS operating_system_type_prior,
       CASE WHEN e.ts IS NOT NULL AND e.timezone IS NOT NULL THEN count(*) FILTER (p.timezone = e.timezone) END AS timezone_prior,
       CASE WHEN e.ts IS NOT NULL AND e.browser_language IS NOT NULL THEN count(*) FILTER (p.browser_language = e.browser_language) END AS browser_language_prior,
       CASE WHEN e.ts IS NOT NULL AND e.device_system_version IS NOT NULL THEN count(*) FILTER (p.device_system_version = e.device_system_version) END AS device_system_version_prior
FROM h e LEFT JOIN h p ON p.customer_id = e.customer_id AND p.ts < e.ts
WHERE e.train
GROUP BY e.rid, e.customer_id, e.event_id, e.ts, e.mcc_code, e.channel_indicator_type, e.operating_system_type, e.timezone, e.browser_language, e.device_system_version
