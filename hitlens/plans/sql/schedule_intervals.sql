-- The schedule with each airing's end time.
SELECT sched_seq, make_timestamp(epoch_us(start_ts)) AS start_ts, dur,
       make_timestamp(epoch_us(start_ts) + dur * 1000000) AS end_ts, title, event_type, channel_id
FROM tv_schedule
