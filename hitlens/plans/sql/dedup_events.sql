-- The log without rows equal to an earlier row in every data column.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY ts, event, ip, ua_is_bot, ua_header, randPAS_user_agent_id, randPAS_session_id,
      page_view_order_number, ua_is_pc, ua_is_mobile, ua_is_tablet, node_id, url, title,
      main_rubric_id, content_is_longread, content_editor_id, content_author_ids
    ORDER BY row_seq) AS k
  FROM hits
)
SELECT row_seq, src_file, make_timestamp(epoch_us(ts)) AS ts, event, ip, ua_is_bot, ua_header,
       randPAS_user_agent_id, randPAS_session_id, page_view_order_number, ua_is_pc, ua_is_mobile,
       ua_is_tablet, node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
       content_author_ids
FROM r WHERE k = 1
