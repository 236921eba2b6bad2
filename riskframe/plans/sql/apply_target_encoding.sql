-- Train-fitted plain target means on every test row; the prior for null or unseen values.
WITH resolved AS (
  SELECT customer_id, event_id, max(target) AS target, label_dttm
  FROM (SELECT *, max(label_dttm) OVER (PARTITION BY customer_id, event_id) AS last_t FROM train_labels) l
  WHERE label_dttm = last_t
  GROUP BY customer_id, event_id, label_dttm
),
training AS (
  SELECT e.*, r.target FROM (SELECT *,
         TRY_CAST(regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 1) || ' ' || regexp_extract(event_dttm, '^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$', 2) AS TIMESTAMP) AS ts
  FROM train_events) e
  JOIN resolved r ON e.customer_id = r.customer_id AND e.event_id = r.event_id
)
SELECT t.customer_id, t.event_id,
  coalesce(m0.v, (SELECT avg(target) FROM training)) AS mcc_code_te,
  coalesce(m1.v, (SELECT avg(target) FROM training)) AS event_type_nm_te,
  coalesce(m2.v, (SELECT avg(target) FROM training)) AS channel_indicator_type_te,
  coalesce(m3.v, (SELECT avg(target) FROM training)) AS pos_cd_te
FROM test_events t
  LEFT JOIN (SELECT mcc_code, avg(target) AS v FROM training GROUP BY mcc_code) m0 ON m0.mcc_code = t.mcc_code
  LEFT JOIN (SELECT event_type_nm, avg(target) AS v FROM training GROUP BY event_type_nm) m1 ON m1.event_type_nm = t.event_type_nm
  LEFT JOIN (SELECT channel_indicator_type, avg(target) AS v FROM training GROUP BY channel_indicator_type) m2 ON m2.channel_indicator_type = t.channel_indicator_type
  LEFT JOIN (SELECT pos_cd, avg(target) AS v FROM training GROUP BY pos_cd) m3 ON m3.pos_cd = t.pos_cd
