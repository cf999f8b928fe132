-- Rows claiming two or more device types.
WITH f AS (
  SELECT row_seq, coalesce(ua_is_pc, false) AS ua_is_pc,
         coalesce(ua_is_mobile, false) AS ua_is_mobile, coalesce(ua_is_tablet, false) AS ua_is_tablet
  FROM hits
)
SELECT *, CAST(ua_is_pc AS INTEGER) + CAST(ua_is_mobile AS INTEGER)
          + CAST(ua_is_tablet AS INTEGER) AS flags_set
FROM f
WHERE CAST(ua_is_pc AS INTEGER) + CAST(ua_is_mobile AS INTEGER) + CAST(ua_is_tablet AS INTEGER) >= 2
