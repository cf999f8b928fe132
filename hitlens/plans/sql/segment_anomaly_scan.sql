WITH log AS (
    SELECT ts::TIMESTAMP AS ts, event, main_rubric_id AS section, ua_is_bot AS bot, src_file,
           coalesce(ua_is_pc, false) AS pc, coalesce(ua_is_mobile, false) AS mobile, coalesce(ua_is_tablet, false) AS tablet FROM hits
    UNION ALL
    SELECT try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), event, main_rubric_id,
           CASE WHEN try_cast(ua_is_bot AS DOUBLE) = floor(try_cast(ua_is_bot AS DOUBLE))
                THEN try_cast(try_cast(ua_is_bot AS DOUBLE) AS INTEGER) END, src_file,
           coalesce(ua_is_pc = 1, false), coalesce(ua_is_mobile = 1, false), coalesce(ua_is_tablet = 1, false) FROM hits_legacy
), days AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(src_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS day FROM log
), hours AS (
    SELECT day + to_hours(h::INT) AS hour_start, h FROM days, range(24) r(h) WHERE day IS NOT NULL
), segmented AS (
    SELECT ts, 'event' AS dimension, event AS value FROM log
    UNION ALL SELECT ts, 'section', section::VARCHAR FROM log
    UNION ALL SELECT ts, 'bot', bot::VARCHAR FROM log
    UNION ALL SELECT ts, 'device', CASE WHEN pc::INT + mobile::INT + tablet::INT = 1
        THEN CASE WHEN pc THEN 'pc' WHEN mobile THEN 'mobile' ELSE 'tablet' END END FROM log
), counted AS (
    SELECT dimension, value, date_trunc('hour', ts) AS hour_start, count(*) AS n FROM segmented WHERE ts IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT s.dimension, s.value, hour_start, h, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT dimension, value FROM segmented) s CROSS JOIN hours
    LEFT JOIN counted c USING (hour_start) WHERE c.dimension = s.dimension AND c.value IS NOT DISTINCT FROM s.value
    UNION ALL
    SELECT s.dimension, s.value, hour_start, h, 0
    FROM (SELECT DISTINCT dimension, value FROM segmented) s CROSS JOIN hours WHERE NOT EXISTS (
        SELECT 1 FROM counted c WHERE c.hour_start = hours.hour_start AND c.dimension = s.dimension AND c.value IS NOT DISTINCT FROM s.value)
), pairs AS (
    SELECT a.dimension, a.value, a.hour_start, a.n, b.n AS other FROM cells a JOIN cells b
    ON a.dimension = b.dimension AND a.value IS NOT DISTINCT FROM b.value AND a.h = b.h AND a.hour_start <> b.hour_start
), usual AS (
    SELECT dimension, value, hour_start, n, median(other)::DOUBLE AS usual, list(other) AS others FROM pairs GROUP BY ALL
), spread AS (
    SELECT *, greatest(list_median(list_transform(others, lambda x: abs(x - usual))), 1)::DOUBLE AS spread FROM usual
)
SELECT hour_start, dimension, value, n::BIGINT AS requests, usual, spread, (n - usual) / spread AS score
FROM spread WHERE abs((n - usual) / spread) > 5
