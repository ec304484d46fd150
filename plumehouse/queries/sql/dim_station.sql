-- uses: refine_readings, sensor_positions
SELECT station_id, location AS name, country, city, latitude, longitude, parameter AS sensor_type, region
FROM refine_readings JOIN sensor_positions USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY timestamp NULLS LAST, parameter, record_id) = 1
