-- Times per split that are missing or not exactly yyyy-MM-dd HH:mm:ss.
SELECT *, n_bad = 0 AS accepted FROM (
SELECT 'pretrain_events' AS split, count(*) AS n_rows, count(*) FILTER (event_dttm IS NULL) AS n_null,
       count(*) FILTER (event_dttm IS NOT NULL AND NOT (regexp_full_match(event_dttm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(event_dttm AS TIMESTAMP) IS NOT NULL)) AS n_bad
FROM pretrain_events
UNION ALL
SELECT 'train_events' AS split, count(*) AS n_rows, count(*) FILTER (event_dttm IS NULL) AS n_null,
       count(*) FILTER (event_dttm IS NOT NULL AND NOT (regexp_full_match(event_dttm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(event_dttm AS TIMESTAMP) IS NOT NULL)) AS n_bad
FROM train_events
UNION ALL
SELECT 'pretest_events' AS split, count(*) AS n_rows, count(*) FILTER (event_dttm IS NULL) AS n_null,
       count(*) FILTER (event_dttm IS NOT NULL AND NOT (regexp_full_match(event_dttm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(event_dttm AS TIMESTAMP) IS NOT NULL)) AS n_bad
FROM pretest_events
UNION ALL
SELECT 'test_events' AS split, count(*) AS n_rows, count(*) FILTER (event_dttm IS NULL) AS n_null,
       count(*) FILTER (event_dttm IS NOT NULL AND NOT (regexp_full_match(event_dttm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(event_dttm AS TIMESTAMP) IS NOT NULL)) AS n_bad
FROM test_events
) counts
