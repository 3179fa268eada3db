WITH readings AS (
  SELECT DISTINCT * FROM weather_readings
  QUALIFY source_file = max(source_file) OVER (PARTITION BY station_id, rowid)
), hours AS (
  SELECT substr(rowid, 1, 13) AS hour, (100 * count(*) FILTER (rain > 0) // count(*))::INT AS wet_percent
  FROM readings WHERE rain IS NOT NULL GROUP BY 1
), latest AS (
  SELECT * FROM crash_incidents QUALIFY source_file = max(source_file) OVER (PARTITION BY tamainid)
), crashes AS (
  SELECT tamainid, substr(max(crash_date), 1, 13) AS hour, coalesce(max(possblinj) > 0, false) AS injury FROM latest GROUP BY 1
), matched AS (
  SELECT h.wet_percent, h.hour, c.tamainid, c.injury FROM hours h FULL JOIN crashes c ON h.hour = c.hour
)
SELECT wet_percent, CASE WHEN wet_percent IS NOT NULL THEN count(DISTINCT hour) END AS n_hours, count(tamainid) AS n_crashes,
       count(*) FILTER (injury) AS n_injury_crashes,
       CASE WHEN wet_percent IS NOT NULL THEN count(tamainid) / count(DISTINCT hour) END AS crashes_per_hour
FROM matched GROUP BY wet_percent
