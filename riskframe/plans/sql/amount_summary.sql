-- Count, nulls, mean, deviation, extremes and nearest-rank quartiles of the amount.
SELECT 'count' AS statistic, (SELECT CAST(count(operaton_amt) AS DOUBLE) FROM train_events) AS value
UNION ALL
SELECT 'null_count' AS statistic, (SELECT CAST(count(*) - count(operaton_amt) AS DOUBLE) FROM train_events) AS value
UNION ALL
SELECT 'mean' AS statistic, (SELECT CAST(avg(operaton_amt) AS DOUBLE) FROM train_events) AS value
UNION ALL
SELECT 'std' AS statistic, (SELECT CAST(stddev_samp(operaton_amt) AS DOUBLE) FROM train_events) AS value
UNION ALL
SELECT 'min' AS statistic, (SELECT CAST(min(operaton_amt) AS DOUBLE) FROM train_events) AS value
UNION ALL
SELECT '25%' AS statistic, CAST((SELECT v FROM (SELECT operaton_amt AS v, row_number() OVER (ORDER BY operaton_amt) - 1 AS pos FROM train_events WHERE operaton_amt IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(operaton_amt) - 1) * 0.25 + 0.5) AS BIGINT) FROM train_events)) AS DOUBLE) AS value
UNION ALL
SELECT '50%' AS statistic, CAST((SELECT v FROM (SELECT operaton_amt AS v, row_number() OVER (ORDER BY operaton_amt) - 1 AS pos FROM train_events WHERE operaton_amt IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(operaton_amt) - 1) * 0.5 + 0.5) AS BIGINT) FROM train_events)) AS DOUBLE) AS value
UNION ALL
SELECT '75%' AS statistic, CAST((SELECT v FROM (SELECT operaton_amt AS v, row_number() OVER (ORDER BY operaton_amt) - 1 AS pos FROM train_events WHERE operaton_amt IS NOT NULL) r
      WHERE pos = (SELECT CAST(floor((count(operaton_amt) - 1) * 0.75 + 0.5) AS BIGINT) FROM train_events)) AS DOUBLE) AS value
UNION ALL
SELECT 'max' AS statistic, (SELECT CAST(max(operaton_amt) AS DOUBLE) FROM train_events) AS value
