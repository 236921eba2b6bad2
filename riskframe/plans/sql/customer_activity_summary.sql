-- Summary over customers of their event counts and fraud counts.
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
a AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS num_events, CAST(coalesce(sum(target), 0) AS BIGINT) AS fraud_count FROM lt GROUP BY customer_id)
SELECT 'count' AS statistic, (SELECT CAST(count(num_events) AS DOUBLE) FROM a) AS num_events, (SELECT CAST(count(fraud_count) AS DOUBLE) FROM a) AS fraud_count
UNION ALL
SELECT 'null_count' AS statistic, (SELECT CAST(count(*) - count(num_events) AS DOUBLE) FROM a) AS num_events, (SELECT CAST(count(*) - count(fraud_count) AS DOUBLE) FROM a) AS fraud_count
UNION ALL
SELECT 'mean' AS statistic, (SELECT CAST(avg(num_events) AS DOUBLE) FROM a) AS num_events, (SELECT CAST(avg(fraud_count) AS DOUBLE) FROM a) AS fraud_count
UNION ALL
SELECT 'std' AS statistic, (SELECT CAST(stddev_samp(num_events) AS DOUBLE) FROM a) AS num_events, (SELECT CAST(stddev_samp(fraud_count) AS DOUBLE) FROM a) AS fraud_count
UNION ALL
SELECT 'min' AS statistic, (SELECT CAST(min(num_events) AS DOUBLE) FROM a) AS num_events, (SELECT CAST(min(fraud_count) AS DOUBLE) FROM a) AS fraud_count
UNION ALL
SELECT '25%' AS statistic, CAST((SELECT v FROM (SELECT num_events AS v, row_number() OVER (ORDER BY num_events) - 1 AS pos FROM a WHERE num_events IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(num_events) - 1) * 0.25 + 0.5) AS BIGINT) FROM a)) AS DOUBLE) AS num_events, CAST((SELECT v FROM (SELECT fraud_count AS v, row_number() OVER (ORDER BY fraud_count) - 1 AS pos FROM a WHERE fraud_count IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(fraud_count) - 1) * 0.25 + 0.5) AS BIGINT) FROM a)) AS DOUBLE) AS fraud_count
UNION ALL
SELECT '50%' AS statistic, CAST((SELECT v FROM (SELECT num_events AS v, row_number() OVER (ORDER BY num_events) - 1 AS pos FROM a WHERE num_events IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(num_events) - 1) * 0.5 + 0.5) AS BIGINT) FROM a)) AS DOUBLE) AS num_events, CAST((SELECT v FROM (SELECT fraud_count AS v, row_number() OVER (ORDER BY fraud_count) - 1 AS pos FROM a WHERE fraud_count IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(fraud_count) - 1) * 0.5 + 0.5) AS BIGINT) FROM a)) AS DOUBLE) AS fraud_count
UNION ALL
SELECT '75%' AS statistic, CAST((SELECT v FROM (SELECT num_events AS v, row_number() OVER (ORDER BY num_events) - 1 AS pos FROM a WHERE num_events IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(num_events) - 1) * 0.75 + 0.5) AS BIGINT) FROM a)) AS DOUBLE) AS num_events, CAST((SELECT v FROM (SELECT fraud_count AS v, row_number() OVER (ORDER BY fraud_count) - 1 AS pos FROM a WHERE fraud_count IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(fraud_count) - 1) * 0.75 + 0.5) AS BIGINT) FROM a)) AS DOUBLE) AS fraud_count
UNION ALL
SELECT 'max' AS statistic, (SELECT CAST(max(num_events) AS DOUBLE) FROM a) AS num_events, (SELECT CAST(max(fraud_count) AS DOUBLE) FROM a) AS fraud_count
