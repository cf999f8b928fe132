-- Rows of sessions that used two or more device types.
WITH s AS (
  SELECT randPAS_session_id,
         CAST(bool_or(coalesce(ua_is_pc, false)) AS INTEGER)
         + CAST(bool_or(coalesce(ua_is_mobile, false)) AS INTEGER)
         + CAST(bool_or(coalesce(ua_is_tablet, false)) AS INTEGER) AS types
  FROM hits WHERE randPAS_session_id IS NOT NULL GROUP BY 1
)
SELECT h.row_seq, h.randPAS_session_id, coalesce(s.types >= 2, false) AS is_multi_device_session
FROM hits h LEFT JOIN s ON h.randPAS_session_id = s.randPAS_session_id
