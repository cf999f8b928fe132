-- Page views per minute without bot rows and without resent copies.
WITH c AS (
  SELECT ip, count(*) AS n FROM hits WHERE ip IS NOT NULL GROUP BY ip
), h AS (
  SELECT h.* FROM hits h LEFT JOIN c ON h.ip = c.ip
  WHERE NOT (coalesce(h.ua_is_bot > 0, false)
             OR coalesce(contains(lower(h.ua_header), 'bot') OR contains(lower(h.ua_header), 'spider')
                         OR contains(lower(h.ua_header), 'crawl'), false)
             OR coalesce(c.n > 100, false))
), d AS (
  SELECT *, row_number() OVER (
    PARTITION BY ts, event, ip, ua_is_bot, ua_header, randPAS_user_agent_id, randPAS_session_id,
      page_view_order_number, ua_is_pc, ua_is_mobile, ua_is_tablet, node_id, url, title,
      main_rubric_id, content_is_longread, content_editor_id, content_author_ids
    ORDER BY row_seq) AS k
  FROM h
)
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS ts, count(*) AS requests
FROM d WHERE k = 1 AND event = 'page_view' AND ts IS NOT NULL GROUP BY 1
