WITH log AS (
    SELECT row_seq, node_id, url, title, nullif(split_part(url, '?', 1), '') AS page, nullif(title, '') AS name,
           coalesce(url, title, main_rubric_id::VARCHAR, content_is_longread::VARCHAR, content_editor_id::VARCHAR,
                    content_author_ids::VARCHAR) IS NOT NULL AS has_content FROM hits
    UNION ALL
    SELECT row_seq, node_id, url, title, nullif(split_part(url, '?', 1), ''), nullif(title, ''),
           coalesce(url, title, main_rubric_id::VARCHAR, content_is_longread::VARCHAR, content_editor_id::VARCHAR,
                    content_author_ids::VARCHAR) IS NOT NULL FROM hits_legacy
), by_page AS (
    SELECT page, node_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY page) AS w,
           row_number() OVER (PARTITION BY page ORDER BY count(*) DESC, node_id) AS place
    FROM log WHERE node_id IS NOT NULL AND page IS NOT NULL GROUP BY page, node_id
), by_title AS (
    SELECT name, node_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY name) AS w,
           row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, node_id) AS place
    FROM log WHERE node_id IS NOT NULL AND name IS NOT NULL GROUP BY name, node_id
)
SELECT row_seq, coalesce(p.node_id, t.node_id) AS node_id,
       CASE WHEN p.w IS NOT NULL THEN 'url' WHEN t.w IS NOT NULL THEN 'title' END AS matched_by,
       coalesce(p.w, t.w, 0)::BIGINT AS witnesses,
       CASE WHEN p.w IS NOT NULL THEN p.n / p.w ELSE t.n / t.w END::DOUBLE AS agreement
FROM log LEFT JOIN by_page p ON log.page = p.page AND p.place = 1 LEFT JOIN by_title t ON log.name = t.name AND t.place = 1
WHERE log.node_id IS NULL AND has_content
