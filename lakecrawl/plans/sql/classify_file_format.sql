SELECT path, classification, header FROM
 (SELECT d.path, d.etag, d.folder, d.size_bytes,
         CASE WHEN l.line LIKE '{%' THEN 'json' WHEN l.line LIKE '%,%' THEN 'csv' ELSE 'unknown' END AS classification,
         CASE WHEN l.line NOT LIKE '{%' AND l.line LIKE '%,%' THEN l.line END AS header
  FROM
 (SELECT f.*, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM landing_files f
  WHERE crawl = 1 AND size_bytes > 0 AND path NOT LIKE '%/'
    AND regexp_extract(path, '([^/]*)$', 1) NOT LIKE '\_%' ESCAPE '\'
    AND regexp_extract(path, '([^/]*)$', 1) NOT LIKE '.%')
d
  LEFT JOIN (SELECT DISTINCT path, etag, line FROM landing_lines WHERE line_no = 1) l USING (path, etag))
x
