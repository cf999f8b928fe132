-- Normal against anomalous records of the counter check.
WITH r AS (
  SELECT randPAS_user_agent_id AS u, randPAS_session_id AS s, row_seq, page_view_order_number AS c
  FROM hits
  WHERE randPAS_user_agent_id IS NOT NULL AND randPAS_session_id IS NOT NULL
    AND page_view_order_number IS NOT NULL
), d AS (
  SELECT c - lag(c) OVER (PARTITION BY u, s ORDER BY row_seq) AS delta FROM r
), a AS (
  SELECT (SELECT count(*) FROM hits) AS total_records,
         (SELECT count(*) FROM d WHERE delta < 0 OR delta > 1) AS anomalous_records
)
SELECT total_records, total_records - anomalous_records AS normal_records, anomalous_records,
       CASE WHEN total_records = 0 THEN NULL ELSE anomalous_records / total_records END AS anomaly_share
FROM a
