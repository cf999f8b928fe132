-- Count and percentage of each counter anomaly type.
WITH r AS (
  SELECT randPAS_user_agent_id AS u, randPAS_session_id AS s, row_seq, page_view_order_number AS c
  FROM hits
  WHERE randPAS_user_agent_id IS NOT NULL AND randPAS_session_id IS NOT NULL
    AND page_view_order_number IS NOT NULL
), d AS (
  SELECT c - lag(c) OVER (PARTITION BY u, s ORDER BY row_seq) AS delta FROM r
), a AS (
  SELECT CASE WHEN delta < 0 THEN 'reset' ELSE 'skip' END AS anomaly_type, count(*) AS anomalies
  FROM d WHERE delta < 0 OR delta > 1 GROUP BY 1
)
SELECT anomaly_type, anomalies, anomalies * 100.0 / sum(anomalies) OVER () AS percentage FROM a
