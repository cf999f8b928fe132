-- Each row with its address's total rows.
SELECT row_seq, ip, count(*) OVER (PARTITION BY ip) AS request_count
FROM hits WHERE ip IS NOT NULL
