       SELECT f.path, (SELECT r.dataset FROM routing_rules r
                       WHERE contains(regexp_extract(f.path, '([^/]*)$', 1), r.pattern)
                       ORDER BY r.rule_order LIMIT 1) AS dataset
       FROM
 (SELECT f.*, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
  FROM landing_files f
  WHERE crawl = 1 AND size_bytes > 0 AND path NOT LIKE '%/'
    AND regexp_extract(path, '([^/]*)$', 1) NOT LIKE '\_%' ESCAPE '\'
    AND regexp_extract(path, '([^/]*)$', 1) NOT LIKE '.%')
f WHERE regexp_matches(f.path, '^landing/inbox/[^/]+$')
