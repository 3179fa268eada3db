SELECT tamainid, source_file, lat, lon, geo_location.lat AS geo_location_lat, geo_location.lon AS geo_location_lon
FROM crash_incidents
