-- Share of sessions per device type, null flags filled; Null-Device is then always 0.
WITH s AS (
  SELECT randPAS_session_id, bool_or(coalesce(ua_is_pc, false)) AS pc,
         bool_or(coalesce(ua_is_mobile, false)) AS mobile,
         bool_or(coalesce(ua_is_tablet, false)) AS tablet
  FROM hits WHERE randPAS_session_id IS NOT NULL GROUP BY 1
), a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE pc) AS pc, count(*) FILTER (WHERE mobile) AS mobile,
         count(*) FILTER (WHERE tablet) AS tablet,
         count(*) FILTER (WHERE CAST(pc AS INTEGER) + CAST(mobile AS INTEGER)
                                + CAST(tablet AS INTEGER) >= 2) AS multi
  FROM s
), r AS (
  SELECT 'pc' AS device, pc AS sessions, n FROM a
  UNION ALL SELECT 'mobile', mobile, n FROM a
  UNION ALL SELECT 'tablet', tablet, n FROM a
  UNION ALL SELECT 'Multi-Device', multi, n FROM a
  UNION ALL SELECT 'Null-Device', 0, n FROM a
)
SELECT device, CAST(sessions AS BIGINT) AS sessions,
       CASE WHEN n = 0 THEN NULL ELSE sessions / n END AS share
FROM r
