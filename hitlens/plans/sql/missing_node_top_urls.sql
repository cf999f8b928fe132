-- Five most frequent URLs among rows missing a content id.
SELECT url, count(*) AS rows
FROM hits
WHERE node_id IS NULL AND url IS NOT NULL
GROUP BY url ORDER BY rows DESC, url LIMIT 5
