-- uses: typed_readings
SELECT record_id, station_id, location, parameter, value, unit, timestamp, latitude, longitude, country, city, source_name
FROM typed_readings
WHERE delivery = 1 AND usable
