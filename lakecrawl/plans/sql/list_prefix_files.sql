SELECT DISTINCT path, size_bytes, modified_at FROM landing_files
WHERE crawl = 2 AND starts_with(path, 'landing/incidents/') AND path <> 'landing/incidents/'
