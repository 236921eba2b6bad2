-- Labelled rows and fraud rate per value of each risk flag, ranked within the flag.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
lt AS (
  SELECT e.*, r.target FROM train_events e
  LEFT JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
),
f AS (
SELECT 'web_rdp_connection' AS flag, CAST(web_rdp_connection AS INTEGER) AS value, target FROM lt WHERE target IS NOT NULL
UNION ALL
SELECT 'compromised' AS flag, CAST((CASE WHEN regexp_matches(compromised, '^[+-]?[0-9]+$') THEN TRY_CAST(compromised AS TINYINT) END) AS INTEGER) AS value, target FROM lt WHERE target IS NOT NULL
UNION ALL
SELECT 'developer_tools' AS flag, CAST(developer_tools AS INTEGER) AS value, target FROM lt WHERE target IS NOT NULL
UNION ALL
SELECT 'phone_voip_call_state' AS flag, CAST(phone_voip_call_state AS INTEGER) AS value, target FROM lt WHERE target IS NOT NULL
),
g AS (SELECT flag, value, CAST(count(*) AS BIGINT) AS count, avg(target) AS fraud_rate FROM f GROUP BY flag, value)
SELECT flag, value, count, fraud_rate,
  CAST(row_number() OVER (PARTITION BY flag ORDER BY fraud_rate DESC NULLS FIRST, value ASC NULLS FIRST) AS INTEGER) AS position FROM g
