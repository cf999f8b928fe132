-- Both declared-bot rules per row.
SELECT row_seq, ua_is_bot, coalesce(ua_is_bot > 0, false) AS is_bot_positive,
       coalesce(ua_is_bot <> 0, false) AS is_bot_nonzero
FROM hits
