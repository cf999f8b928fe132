-- Rows inside and outside sessions whose set flags total more than one.
WITH s AS (
  SELECT randPAS_session_id,
         sum(CAST(coalesce(ua_is_pc, false) AS INTEGER) + CAST(coalesce(ua_is_mobile, false) AS INTEGER)
             + CAST(coalesce(ua_is_tablet, false) AS INTEGER)) AS total
  FROM hits WHERE randPAS_session_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT coalesce(s.total > 1, false) AS multi
  FROM hits h LEFT JOIN s ON h.randPAS_session_id = s.randPAS_session_id
)
SELECT count(*) FILTER (WHERE multi) AS multi_device_rows,
       count(*) FILTER (WHERE NOT multi) AS single_device_rows
FROM f
