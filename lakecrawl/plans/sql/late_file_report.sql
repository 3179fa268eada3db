SELECT source_file, file_day, first_reading_day, datediff('day', first_reading_day, file_day)::INTEGER AS lag_days
FROM (SELECT source_file,
             strptime(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^[^-]+-(\d{8})', 1), '%Y%m%d')::DATE AS file_day,
             min(CAST(substr(rowid, 1, 10) AS DATE)) AS first_reading_day
      FROM weather_readings GROUP BY 1, 2)
WHERE first_reading_day < file_day
