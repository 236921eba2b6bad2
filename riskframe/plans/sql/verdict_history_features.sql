-- Brute force: each event joined with all earlier verdicts of its customer, of which the latest per operation holds.
WITH e AS (
  SELECT *, row_number() OVER () AS rid,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM (SELECT 'train_events' AS split, customer_id, event_id, event_dttm FROM train_events
        UNION ALL SELECT 'pretest_events', customer_id, event_id, event_dttm FROM pretest_events
        UNION ALL SELECT 'test_events', customer_id, event_id, event_dttm FROM test_events)),
v AS (SELECT customer_id, event_id, label_dttm, max(target) AS target
      FROM (SELECT customer_id, event_id, label_dttm, target FROM train_labels
            UNION ALL SELECT customer_id, event_id, label_dttm, target FROM pretest_labels)
      GROUP BY ALL),
known AS (SELECT e.rid, v.event_id, max(v.label_dttm) AS label_dttm, arg_max(v.target, v.label_dttm) AS target
          FROM e JOIN v ON v.customer_id = e.customer_id AND v.label_dttm < e.ts
          GROUP BY e.rid, v.event_id),
total AS (SELECT rid, count(*) AS verdicts, count(*) FILTER (target = 1) AS frauds, max(label_dttm) FILTER (target = 1) AS last_fraud
          FROM known GROUP BY rid)
SELECT e.split, e.customer_id, e.event_id, e.ts AS event_dttm,
       CASE WHEN e.ts IS NOT NULL THEN coalesce(t.verdicts, 0) END AS known_verdicts,
       CASE WHEN e.ts IS NOT NULL THEN coalesce(t.frauds, 0) END AS known_frauds,
       t.last_fraud AS last_fraud_dttm
FROM e LEFT JOIN total t ON t.rid = e.rid
