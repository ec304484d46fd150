-- uses: refine_readings, nearest_cells, weather_wide
SELECT
    record_id, station_id, parameter, value AS actual_value, timestamp AS reading_timestamp,
    forecast_time AS forecast_timestamp, temp_2m AS forecast_value,
    (epoch_us(timestamp) - epoch_us(forecast_time)) / 3.6e9 AS diff_hours
FROM refine_readings
JOIN nearest_cells USING (latitude, longitude)
LEFT JOIN (SELECT * FROM weather_wide WHERE forecast_time IS NOT NULL AND temp_2m IS NOT NULL) USING (grid_lat, grid_lon)
WHERE cell_rank = 1 AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY abs(diff_hours), forecast_time, cycle_date DESC NULLS LAST, cycle_hour DESC NULLS LAST
) = 1
