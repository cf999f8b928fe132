-- One quality profile per (user, session).
WITH r AS (
  SELECT randPAS_user_agent_id AS u, randPAS_session_id AS s, row_seq, page_view_order_number AS c
  FROM hits
  WHERE randPAS_user_agent_id IS NOT NULL AND randPAS_session_id IS NOT NULL
    AND page_view_order_number IS NOT NULL
), d AS (
  SELECT u, s, c - lag(c) OVER (PARTITION BY u, s ORDER BY row_seq) AS delta FROM r
), b AS (
  SELECT u, s, count(*) FILTER (WHERE delta < 0) AS resets, count(*) FILTER (WHERE delta > 1) AS skips
  FROM d GROUP BY u, s
), p AS (
  SELECT randPAS_user_agent_id AS user_id, randPAS_session_id AS session_id, count(*) AS rows,
         count(*) FILTER (WHERE event = 'page_view') AS page_views,
         CAST(bool_or(coalesce(ua_is_pc, false)) AS INTEGER)
         + CAST(bool_or(coalesce(ua_is_mobile, false)) AS INTEGER)
         + CAST(bool_or(coalesce(ua_is_tablet, false)) AS INTEGER) AS device_types,
         count(DISTINCT ip) AS ips,
         count(*) FILTER (WHERE node_id IS NULL AND (url IS NOT NULL OR main_rubric_id IS NOT NULL
               OR content_is_longread IS NOT NULL OR content_editor_id IS NOT NULL
               OR content_author_ids IS NOT NULL OR title IS NOT NULL)) AS missing_node_rows,
         make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
  FROM hits
  WHERE randPAS_user_agent_id IS NOT NULL AND randPAS_session_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.user_id, p.session_id, p.rows, p.page_views, coalesce(b.resets, 0) AS resets,
       coalesce(b.skips, 0) AS skips, p.device_types, p.ips, p.missing_node_rows, p.first_ts, p.last_ts
FROM p LEFT JOIN b ON p.user_id = b.u AND p.session_id = b.s
