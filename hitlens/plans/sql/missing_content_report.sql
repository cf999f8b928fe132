-- Rows of both layouts lacking a content id despite content evidence.
WITH log AS (
  SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, node_id, url, main_rubric_id,
         content_is_longread, content_editor_id, content_author_ids, title
  FROM hits
  UNION ALL
  SELECT row_seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), node_id, url, main_rubric_id,
         content_is_longread, content_editor_id, content_author_ids, title
  FROM hits_legacy
), e AS (
  SELECT row_seq, ts, url, title,
         CAST((url IS NOT NULL) AS INTEGER) + CAST((main_rubric_id IS NOT NULL) AS INTEGER)
         + CAST((content_is_longread IS NOT NULL) AS INTEGER)
         + CAST((content_editor_id IS NOT NULL) AS INTEGER)
         + CAST((content_author_ids IS NOT NULL) AS INTEGER)
         + CAST((title IS NOT NULL) AS INTEGER) AS evidence_count
  FROM log WHERE node_id IS NULL
)
SELECT * FROM e WHERE evidence_count > 0
