-- Page views and distinct addresses during each airing.
WITH v AS (
  SELECT epoch_us(ts) AS us, ip FROM hits WHERE event = 'page_view' AND ts IS NOT NULL
), a AS (
  SELECT sched_seq, channel_id, title, event_type, start_ts, dur,
         epoch_us(start_ts) AS s_us, epoch_us(start_ts) + dur * 1000000 AS e_us
  FROM tv_schedule WHERE start_ts IS NOT NULL AND dur IS NOT NULL
), j AS (
  SELECT a.sched_seq, count(v.us) AS requests, count(DISTINCT v.ip) AS unique_ips
  FROM a JOIN v ON a.s_us <= v.us AND v.us <= a.e_us
  GROUP BY a.sched_seq
)
SELECT a.sched_seq, a.channel_id, a.title, a.event_type, make_timestamp(a.s_us) AS start_ts, a.dur,
       coalesce(j.requests, 0) AS requests, coalesce(j.unique_ips, 0) AS unique_ips,
       CASE WHEN a.dur <> 0 THEN coalesce(j.requests, 0) / (a.dur / 60.0) END AS requests_per_minute
FROM a LEFT JOIN j ON a.sched_seq = j.sched_seq
