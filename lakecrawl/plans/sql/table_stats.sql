 WITH g AS (SELECT * FROM
 (WITH k AS (SELECT *, CASE WHEN classification = 'csv' THEN header WHEN classification = 'json' THEN 'json' END AS tkey
             FROM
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
x),
       t AS (SELECT folder, tkey, count(*) OVER (PARTITION BY folder) AS n
             FROM (SELECT DISTINCT folder, tkey FROM k WHERE tkey IS NOT NULL)),
       named AS (SELECT folder, tkey, 'landing_' || replace(substr(folder, 9), '/', '_')
                        || CASE WHEN n > 1 THEN '_' || substr(md5(tkey), 1, 8) ELSE '' END AS table_name FROM t)
  SELECT k.*, named.table_name FROM k JOIN named USING (folder, tkey))
g0),
      rec AS (SELECT g.table_name,
                     sum(CASE WHEN g.classification = 'csv'
                              THEN (l.line_no > 1 AND len(str_split(l.line, ',')) = len(str_split(g.header, ',')))
                              ELSE (l.line LIKE '{%' AND json_valid(l.line) AND rtrim(l.line) LIKE '%}') END::INT) AS n
              FROM g JOIN (SELECT DISTINCT * FROM landing_lines) l USING (path, etag) GROUP BY 1),
      b AS (SELECT table_name,
                   sum(size_bytes - CASE WHEN classification = 'csv'
                                         THEN least(octet_length(encode(header)) + 1, size_bytes) ELSE 0 END) AS bytes
            FROM g GROUP BY 1)
 SELECT table_name, coalesce(n, 0) AS record_count, CASE WHEN n > 0 THEN bytes / n END AS avg_record_size
 FROM b LEFT JOIN rec USING (table_name)
