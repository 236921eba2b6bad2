-- Missing-device flags and equals-one risk flags per event.
SELECT customer_id, event_id,
  CAST(device_system_version IS NULL AS TINYINT) AS device_missing,
  CAST(browser_language IS NULL AS TINYINT) AS browser_missing,
  CAST(timezone IS NULL AS TINYINT) AS timezone_missing,
  CAST(phone_voip_call_state = 1 AS TINYINT) AS voip_flag,
  CAST(web_rdp_connection = 1 AS TINYINT) AS rdp_flag,
  CAST((CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END) = 1 AS TINYINT) AS compromised_flag
FROM train_events
