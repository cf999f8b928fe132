-- Never-null device flags and one session column for both layouts.
SELECT row_seq, randPAS_session_id, coalesce(ua_is_pc, false) AS ua_is_pc,
       coalesce(ua_is_mobile, false) AS ua_is_mobile, coalesce(ua_is_tablet, false) AS ua_is_tablet
FROM hits
UNION ALL
SELECT row_seq, randPASS_session_id, coalesce(ua_is_pc = 1, false), coalesce(ua_is_mobile = 1, false),
       coalesce(ua_is_tablet = 1, false)
FROM hits_legacy
