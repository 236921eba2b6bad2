-- Sessions that begin 1800 seconds or more after the customer's previous event.
WITH parsed AS (
  SELECT customer_id, session_id,
    TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events
), timed AS (
  SELECT *, lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS before, count(*) OVER (PARTITION BY session_id) AS id_events
  FROM parsed WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR epoch(ts) - epoch(before) >= 1800 THEN 1 ELSE 0 END)
    OVER (PARTITION BY customer_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session_no
  FROM timed
)
SELECT customer_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
  count(DISTINCT session_id) AS n_delivered, count(*) FILTER (session_id IS NULL) AS n_without_id,
  count(DISTINCT session_id) = 1 AND count(session_id) = count(*) AND max(id_events) = count(*) AS same_as_delivered
FROM numbered GROUP BY customer_id, session_no
