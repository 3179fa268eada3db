SELECT source_file, rowid, arcint AS arcint_in,
       CASE WHEN arcint BETWEEN -32768 AND 32767 THEN CAST(arcint AS SMALLINT) END AS arcint
FROM weather_readings
