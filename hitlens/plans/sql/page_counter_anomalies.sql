-- Counter resets and skips per (user, session) in row_seq order.
WITH r AS (
  SELECT randPAS_user_agent_id AS user_id, randPAS_session_id AS session_id, row_seq,
         page_view_order_number
  FROM hits
  WHERE randPAS_user_agent_id IS NOT NULL AND randPAS_session_id IS NOT NULL
    AND page_view_order_number IS NOT NULL
), s AS (
  SELECT *, row_number() OVER w - 1 AS event_index,
         lag(page_view_order_number) OVER w AS previous_number
  FROM r WINDOW w AS (PARTITION BY user_id, session_id ORDER BY row_seq)
)
SELECT user_id, session_id, row_seq, event_index, page_view_order_number, previous_number,
       page_view_order_number - previous_number AS delta,
       CASE WHEN page_view_order_number - previous_number < 0 THEN 'reset' ELSE 'skip' END
         AS anomaly_type
FROM s
WHERE previous_number IS NOT NULL
  AND (page_view_order_number - previous_number < 0 OR page_view_order_number - previous_number > 1)
