-- Distinct sessions per UTC hour of day.
SELECT CAST(hour(make_timestamp(epoch_us(ts))) AS INTEGER) AS hour,
       count(DISTINCT randPAS_session_id) AS sessions
FROM hits WHERE ts IS NOT NULL GROUP BY 1
