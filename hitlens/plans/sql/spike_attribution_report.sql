-- Ten busiest page-view minutes of both layouts with programmes on air and a verdict.
WITH log AS (
  SELECT epoch_us(ts) AS us, event FROM hits
  UNION ALL
  SELECT epoch_us(try_strptime(ts, '%Y-%m-%dT%H:%M:%S')), event FROM hits_legacy
), s AS (
  SELECT (us // 60000000) * 60000000 AS us, count(*) AS requests
  FROM log WHERE event = 'page_view' AND us IS NOT NULL GROUP BY 1
), w AS (
  SELECT *, max(requests) OVER (ORDER BY us ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS before,
         max(requests) OVER (ORDER BY us ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS after
  FROM s
), p AS (
  SELECT us, requests, CASE WHEN requests > before AND requests > after THEN requests END AS local_max
  FROM w ORDER BY requests DESC, us LIMIT 10
), pop AS (
  SELECT event_type FROM tv_schedule
  WHERE event_type IS NOT NULL AND event_type <> 'Прочее'
  GROUP BY event_type ORDER BY count(*) DESC, min(sched_seq) LIMIT 10
), m AS (
  SELECT p.us, t.sched_seq, t.title, t.event_type, t.channel_id,
         t.event_type IN (SELECT event_type FROM pop) AS popular
  FROM p JOIN tv_schedule t
    ON epoch_us(t.start_ts) <= p.us AND p.us <= epoch_us(t.start_ts) + t.dur * 1000000
), f AS (
  SELECT us, count(*) AS matches,
         list({'title': title, 'event_type': event_type, 'channel_id': channel_id} ORDER BY sched_seq)
           AS shows,
         arg_min(title, sched_seq) FILTER (WHERE popular) AS explaining_title,
         bool_or(popular) AS any_popular
  FROM m GROUP BY us
)
SELECT make_timestamp(p.us) AS ts, p.requests, p.local_max,
       coalesce(f.shows, CAST([] AS STRUCT(title VARCHAR, event_type VARCHAR, channel_id BIGINT)[]))
         AS matched_shows,
       CASE WHEN coalesce(f.any_popular, false) THEN 'explained'
            WHEN f.matches > 0 THEN 'unexplained' ELSE 'no_match' END AS verdict,
       CASE WHEN f.any_popular THEN f.explaining_title END AS explaining_title
FROM p LEFT JOIN f ON p.us = f.us
