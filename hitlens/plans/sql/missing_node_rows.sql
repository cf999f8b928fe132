-- Rows without a content id but with some content evidence.
SELECT row_seq, make_timestamp(epoch_us(ts)) AS ts, url, main_rubric_id, content_is_longread,
       content_editor_id, content_author_ids, title
FROM hits
WHERE node_id IS NULL AND (url IS NOT NULL OR main_rubric_id IS NOT NULL
      OR content_is_longread IS NOT NULL OR content_editor_id IS NOT NULL
      OR content_author_ids IS NOT NULL OR title IS NOT NULL)
