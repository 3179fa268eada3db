SELECT source_file, 'weather' AS dataset, count(*) AS n_rows, count(DISTINCT w) AS n_distinct,
       count(*) - count(DISTINCT w) AS n_repeats
FROM (SELECT source_file, w FROM weather_readings w) GROUP BY source_file
UNION ALL
SELECT source_file, 'incidents', count(*), count(DISTINCT c), count(*) - count(DISTINCT c)
FROM (SELECT source_file, c FROM crash_incidents c) GROUP BY source_file
