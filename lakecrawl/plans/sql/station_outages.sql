WITH times AS (
  SELECT station_id, try_strptime(rowid, '%Y-%m-%dT%H:%M:%S') AS read_at,
         bool_or(coalesce(tempout, hitemp, lowtemp, outhum, dewpt, windspeed, windrun, hispeed, windchill, heatindex,
                          thwindex, bar, rain, rainrate, heatdd, cooldd) IS NOT NULL
                 OR winddir IS NOT NULL OR hidir IS NOT NULL) AS live
  FROM weather_readings
  WHERE regexp_full_match(rowid, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') AND try_strptime(rowid, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
), lives AS (
  SELECT station_id, read_at AS last_live, lead(read_at) OVER (PARTITION BY station_id ORDER BY read_at) AS next_live FROM times WHERE live
)
SELECT station_id, last_live, next_live, (epoch(next_live) - epoch(last_live))::BIGINT // 60 AS minutes,
       (SELECT count(*) FROM times t WHERE t.station_id = l.station_id AND t.read_at > last_live AND t.read_at < next_live) AS n_dead
FROM lives l
WHERE next_live > last_live + INTERVAL 15 MINUTE
