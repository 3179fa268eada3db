SELECT coalesce(o.path, n.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.etag AS old_etag, n.etag AS new_etag, o.size_bytes AS old_size, n.size_bytes AS new_size
FROM (SELECT DISTINCT path, etag, size_bytes FROM landing_files WHERE crawl = 1) o
FULL OUTER JOIN (SELECT DISTINCT path, etag, size_bytes FROM landing_files WHERE crawl = 2) n ON o.path = n.path
WHERE o.path IS NULL OR n.path IS NULL OR o.etag <> n.etag
