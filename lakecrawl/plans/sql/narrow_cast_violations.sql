SELECT source_file, station_id, rowid, arcint FROM weather_readings
WHERE arcint IS NOT NULL AND arcint NOT BETWEEN -32768 AND 32767
