-- Both layouts as one typed log; rows with unreadable times left out.
WITH legacy AS (
  SELECT row_seq, src_file, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS ts, event, ip,
         CASE WHEN try_cast(ua_is_bot AS DOUBLE) = floor(try_cast(ua_is_bot AS DOUBLE))
              THEN try_cast(try_cast(ua_is_bot AS DOUBLE) AS INTEGER) END AS ua_is_bot,
         CAST(NULL AS VARCHAR) AS ua_header, randPAS_user_agent_id,
         randPASS_session_id AS randPAS_session_id, page_view_order_number,
         CASE ua_is_pc WHEN 1 THEN true WHEN 0 THEN false END AS ua_is_pc,
         CASE ua_is_mobile WHEN 1 THEN true WHEN 0 THEN false END AS ua_is_mobile,
         CASE ua_is_tablet WHEN 1 THEN true WHEN 0 THEN false END AS ua_is_tablet,
         node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
         content_author_ids
  FROM hits_legacy
), cur AS (
  SELECT row_seq, src_file, make_timestamp(epoch_us(ts)) AS ts, event, ip, ua_is_bot, ua_header,
         randPAS_user_agent_id, randPAS_session_id, page_view_order_number, ua_is_pc, ua_is_mobile,
         ua_is_tablet, node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
         content_author_ids
  FROM hits
), u AS (SELECT * FROM cur UNION ALL SELECT * FROM legacy)
SELECT row_seq, src_file, ts, CAST(ts AS DATE) AS date, event, ip, ua_is_bot, ua_header,
       randPAS_user_agent_id, randPAS_session_id, page_view_order_number, ua_is_pc, ua_is_mobile,
       ua_is_tablet, node_id, url, title, main_rubric_id, content_is_longread, content_editor_id,
       content_author_ids
FROM u WHERE ts IS NOT NULL
