-- uses: refine_readings, sensor_positions, nearest_cells, weather_wide
WITH forecasts AS (
    SELECT latitude, longitude, sum(temp_2m * weight) / sum(weight) FILTER (temp_2m IS NOT NULL) AS forecast_value
    FROM nearest_cells JOIN weather_wide USING (grid_lat, grid_lon)
    GROUP BY ALL
)
SELECT
    record_id, station_id, parameter, value AS actual_value, unit, timestamp AS reading_timestamp,
    forecast_value, timestamp AS forecast_timestamp, grid_lat AS nearest_grid_lat, grid_lon AS nearest_grid_lon,
    distance_km, country, city, region, strftime(timestamp, '%Y-%m-%d') AS event_date
FROM refine_readings
JOIN sensor_positions USING (latitude, longitude)
JOIN forecasts USING (latitude, longitude)
JOIN nearest_cells USING (latitude, longitude)
WHERE cell_rank = 1
