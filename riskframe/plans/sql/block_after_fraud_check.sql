-- Events after each customer's first fraud verdict, with the targets that later verdicts leave them.
WITH labels AS (SELECT * FROM train_labels UNION ALL BY NAME SELECT * FROM pretest_labels),
blocked AS (SELECT customer_id, min(label_dttm) AS blocked_from FROM labels WHERE target = 1 GROUP BY customer_id),
verdicts AS (
  SELECT customer_id, event_id, target FROM labels
  QUALIFY row_number() OVER (PARTITION BY customer_id, event_id ORDER BY label_dttm DESC, target DESC) = 1
),
delivered AS (
  SELECT customer_id, event_id, event_dttm, operaton_amt FROM pretrain_events
  UNION SELECT customer_id, event_id, event_dttm, operaton_amt FROM train_events
  UNION SELECT customer_id, event_id, event_dttm, operaton_amt FROM pretest_events
  UNION SELECT customer_id, event_id, event_dttm, operaton_amt FROM test_events
),
judged AS (
  SELECT b.customer_id, b.blocked_from, e.operaton_amt, v.target, e.event_id IS NOT NULL AS known,
         coalesce(TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) > b.blocked_from, false) AS stopped
  FROM blocked b LEFT JOIN delivered e ON e.customer_id = b.customer_id
  LEFT JOIN verdicts v ON v.customer_id = e.customer_id AND v.event_id = e.event_id
)
SELECT customer_id, blocked_from,
  count(*) FILTER (stopped) AS n_stopped,
  count(*) FILTER (stopped AND target = 1) AS fraud_stopped,
  count(*) FILTER (stopped AND target = 0) AS legit_stopped,
  coalesce(CAST(sum(CAST(operaton_amt AS DECIMAL(38,2))) FILTER (stopped AND target = 1) AS DOUBLE), 0.0) AS fraud_amt_stopped,
  count(*) FILTER (known AND NOT stopped AND target = 1) AS fraud_missed
FROM judged GROUP BY customer_id, blocked_from
