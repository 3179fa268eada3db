SELECT DISTINCT * FROM weather_readings
