SELECT folder, count(*) AS n_files, sum(size_bytes) AS n_bytes FROM
 (SELECT f.*, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM landing_files f
  WHERE crawl = 1 AND size_bytes > 0 AND path NOT LIKE '%/'
    AND regexp_extract(path, '([^/]*)$', 1) NOT LIKE '\_%' ESCAPE '\'
    AND regexp_extract(path, '([^/]*)$', 1) NOT LIKE '.%')
d GROUP BY folder
