-- Fast events (gap under 60 s, first event counting) of the whole session over the customer's earlier ones.
WITH p AS (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events),
o AS (
  SELECT *, CAST(coalesce(epoch(ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, event_id)), 0) < 60 AS BIGINT) AS fast
  FROM p WHERE ts IS NOT NULL
),
f AS (
  SELECT *, sum(fast) OVER (PARTITION BY customer_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_fast
  FROM o
),
allrows AS (
  SELECT customer_id, event_id, session_id, ts, fast, prior_fast FROM f
  UNION ALL
  SELECT customer_id, event_id, session_id, ts, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM p WHERE ts IS NULL
),
s AS (SELECT session_id, coalesce(sum(fast), 0) AS session_fast FROM allrows GROUP BY session_id)
SELECT a.customer_id, a.event_id, a.session_id, CAST(s.session_fast AS BIGINT) AS session_fast, CAST(a.prior_fast AS BIGINT) AS prior_fast,
  CASE WHEN a.ts IS NOT NULL AND a.prior_fast > 0 THEN s.session_fast / a.prior_fast END AS fast_ops_ratio
FROM allrows a JOIN s ON s.session_id IS NOT DISTINCT FROM a.session_id
