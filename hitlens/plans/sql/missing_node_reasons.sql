-- How often each evidence column is filled among rows missing a content id.
WITH m AS (
  SELECT * FROM hits
  WHERE node_id IS NULL AND (url IS NOT NULL OR main_rubric_id IS NOT NULL
        OR content_is_longread IS NOT NULL OR content_editor_id IS NOT NULL
        OR content_author_ids IS NOT NULL OR title IS NOT NULL)
)
SELECT 'url' AS column_name, count(url) AS rows FROM m
UNION ALL SELECT 'main_rubric_id', count(main_rubric_id) FROM m
UNION ALL SELECT 'content_is_longread', count(content_is_longread) FROM m
UNION ALL SELECT 'content_editor_id', count(content_editor_id) FROM m
UNION ALL SELECT 'content_author_ids', count(content_author_ids) FROM m
UNION ALL SELECT 'title', count(title) FROM m
