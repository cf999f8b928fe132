-- Device-type shares of sessions over both layouts; Null-Device is always 0.
WITH log AS (
  SELECT randPAS_session_id AS sid, ua_is_pc AS pc, ua_is_mobile AS mobile, ua_is_tablet AS tablet
  FROM hits
  UNION ALL
  SELECT randPASS_session_id, ua_is_pc = 1, ua_is_mobile = 1, ua_is_tablet = 1 FROM hits_legacy
), s AS (
  SELECT sid, bool_or(coalesce(pc, false)) AS pc, bool_or(coalesce(mobile, false)) AS mobile,
         bool_or(coalesce(tablet, false)) AS tablet
  FROM log WHERE sid IS NOT NULL GROUP BY sid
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
