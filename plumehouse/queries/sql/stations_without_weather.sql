-- uses: refine_readings, sensor_positions, cells_within_radius
SELECT
    station_id, latitude, longitude, region,
    count(*) AS lost_readings, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM refine_readings
JOIN sensor_positions USING (latitude, longitude)
ANTI JOIN cells_within_radius USING (latitude, longitude)
GROUP BY ALL
