-- uses: typed_weather
SELECT variable, value, forecast_time, grid_lat, grid_lon, cycle_date, cycle_hour
FROM typed_weather
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, variable, cycle_date, cycle_hour ORDER BY forecast_time NULLS LAST, value NULLS LAST
) = 1
