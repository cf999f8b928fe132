-- Sessions that used two or more device types.
WITH s AS (
  SELECT randPAS_session_id, bool_or(coalesce(ua_is_pc, false)) AS ua_is_pc,
         bool_or(coalesce(ua_is_mobile, false)) AS ua_is_mobile,
         bool_or(coalesce(ua_is_tablet, false)) AS ua_is_tablet
  FROM hits WHERE randPAS_session_id IS NOT NULL GROUP BY 1
)
SELECT *, CAST(ua_is_pc AS INTEGER) + CAST(ua_is_mobile AS INTEGER)
          + CAST(ua_is_tablet AS INTEGER) AS device_count
FROM s
WHERE CAST(ua_is_pc AS INTEGER) + CAST(ua_is_mobile AS INTEGER) + CAST(ua_is_tablet AS INTEGER) >= 2
