-- Rows whose declared-bot value is not exactly 1.
SELECT row_seq, ua_is_bot FROM hits WHERE ua_is_bot IS DISTINCT FROM 1
