-- One row per UTC date with every anomaly signal.
WITH c AS (
  SELECT ip, count(*) AS n FROM hits WHERE ip IS NOT NULL GROUP BY ip
), base AS (
  SELECT h.*, CAST(make_timestamp(epoch_us(h.ts)) AS DATE) AS date,
         h.ip IS NOT NULL AND NOT coalesce(h.ua_is_bot > 0, false)
           AND (c.n > 100 OR coalesce(contains(lower(h.ua_header), 'bot')
                OR contains(lower(h.ua_header), 'spider') OR contains(lower(h.ua_header), 'crawl'), false))
           AS hidden
  FROM hits h LEFT JOIN c ON h.ip = c.ip
), dup AS (
  SELECT row_seq, row_number() OVER (
    PARTITION BY ts, event, ip, ua_is_bot, ua_header, randPAS_user_agent_id, randPAS_session_id,
      page_view_order_number, ua_is_pc, ua_is_mobile, ua_is_tablet, node_id, url, title,
      main_rubric_id, content_is_longread, content_editor_id, content_author_ids
    ORDER BY row_seq) > 1 AS resent
  FROM hits
), q AS (
  SELECT row_seq, page_view_order_number - lag(page_view_order_number) OVER (
    PARTITION BY randPAS_user_agent_id, randPAS_session_id ORDER BY row_seq) AS delta
  FROM hits
  WHERE randPAS_user_agent_id IS NOT NULL AND randPAS_session_id IS NOT NULL
    AND page_view_order_number IS NOT NULL
)
SELECT b.date, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(b.ua_is_bot > 0, false)) AS declared_bot_rows,
       count(*) FILTER (WHERE b.hidden) AS hidden_bot_rows,
       count(*) FILTER (WHERE d.resent) AS resent_rows,
       count(*) FILTER (WHERE q.delta < 0 OR q.delta > 1) AS counter_anomalies,
       count(*) FILTER (WHERE b.node_id IS NULL AND (b.url IS NOT NULL OR b.main_rubric_id IS NOT NULL
             OR b.content_is_longread IS NOT NULL OR b.content_editor_id IS NOT NULL
             OR b.content_author_ids IS NOT NULL OR b.title IS NOT NULL)) AS missing_node_rows,
       count(*) FILTER (WHERE CAST(coalesce(b.ua_is_pc, false) AS INTEGER)
             + CAST(coalesce(b.ua_is_mobile, false) AS INTEGER)
             + CAST(coalesce(b.ua_is_tablet, false) AS INTEGER) >= 2) AS conflicting_device_rows
FROM base b JOIN dup d ON b.row_seq = d.row_seq LEFT JOIN q ON b.row_seq = q.row_seq
WHERE b.ts IS NOT NULL
GROUP BY b.date
