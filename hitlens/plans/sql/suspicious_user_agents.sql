-- Agents naming a bot, spider or crawler in any case.
SELECT row_seq, ua_header,
       coalesce(contains(lower(ua_header), 'bot') OR contains(lower(ua_header), 'spider')
                OR contains(lower(ua_header), 'crawl'), false) AS suspicious_ua
FROM hits
