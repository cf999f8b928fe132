-- Rows of sessions whose set device flags total more than one.
WITH s AS (
  SELECT randPAS_session_id,
         sum(CAST(coalesce(ua_is_pc, false) AS INTEGER) + CAST(coalesce(ua_is_mobile, false) AS INTEGER)
             + CAST(coalesce(ua_is_tablet, false) AS INTEGER)) AS total
  FROM hits WHERE randPAS_session_id IS NOT NULL GROUP BY 1
)
SELECT h.row_seq, h.randPAS_session_id, coalesce(s.total > 1, false) AS is_multi_device_session
FROM hits h LEFT JOIN s ON h.randPAS_session_id = s.randPAS_session_id
