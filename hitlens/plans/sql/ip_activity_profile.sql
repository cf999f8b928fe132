-- One activity profile per non-null address.
SELECT ip, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(ua_is_bot > 0, false)) AS declared_requests,
       count(*) FILTER (WHERE coalesce(contains(lower(ua_header), 'bot')
                                       OR contains(lower(ua_header), 'spider')
                                       OR contains(lower(ua_header), 'crawl'), false))
         AS suspicious_requests,
       count(*) FILTER (WHERE hour(make_timestamp(epoch_us(ts))) BETWEEN 0 AND 7) AS night_requests,
       count(DISTINCT CAST(make_timestamp(epoch_us(ts)) AS DATE)) AS active_days,
       make_timestamp(epoch_us(min(ts))) AS first_seen,
       make_timestamp(epoch_us(max(ts))) AS last_seen,
       count(DISTINCT randPAS_session_id) AS sessions, count(*) > 100 AS is_busy
FROM hits WHERE ip IS NOT NULL GROUP BY ip
