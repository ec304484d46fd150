-- uses: nearest_cells, weather_values
SELECT
    latitude, longitude, variable,
    sum(value * weight) / sum(weight) FILTER (value IS NOT NULL) AS forecast_value,
    sum(value * weight) / sum(weight) AS forecast_value_all_weights,
    count(value) AS values_used,
    count(*) - count(value) AS values_missing
FROM nearest_cells JOIN weather_values USING (grid_lat, grid_lon)
GROUP BY ALL
