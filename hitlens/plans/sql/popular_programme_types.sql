-- Ten most scheduled programme types, without null and 'Other'.
SELECT event_type, count(*) AS programs
FROM tv_schedule
WHERE event_type IS NOT NULL AND event_type <> 'Прочее'
GROUP BY event_type ORDER BY programs DESC, min(sched_seq) LIMIT 10
