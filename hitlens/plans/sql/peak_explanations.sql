-- Verdict per busiest minute: a popular programme type on air, other programmes, or none.
WITH s AS (
  SELECT (epoch_us(ts) // 60000000) * 60000000 AS us, count(*) AS requests
  FROM hits WHERE event = 'page_view' AND ts IS NOT NULL GROUP BY 1
), p AS (
  SELECT us, requests FROM s ORDER BY requests DESC, us LIMIT 10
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
         arg_min(title, sched_seq) FILTER (WHERE popular) AS title,
         arg_min(event_type, sched_seq) FILTER (WHERE popular) AS event_type,
         arg_min(channel_id, sched_seq) FILTER (WHERE popular) AS channel_id,
         bool_or(popular) AS any_popular
  FROM m GROUP BY us
)
SELECT make_timestamp(p.us) AS ts, p.requests,
       CASE WHEN coalesce(f.any_popular, false) THEN 'explained'
            WHEN f.matches > 0 THEN 'unexplained' ELSE 'no_match' END AS verdict,
       CASE WHEN f.any_popular THEN f.title END AS title,
       CASE WHEN f.any_popular THEN f.event_type END AS event_type,
       CASE WHEN f.any_popular THEN f.channel_id END AS channel_id
FROM p LEFT JOIN f ON p.us = f.us
