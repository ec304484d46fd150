-- uses: refine_weather
SELECT
    grid_lat, grid_lon, forecast_time, cycle_date, cycle_hour,
    min(value) FILTER (variable = 'dewpoint_2m') AS dewpoint_2m,
    min(value) FILTER (variable = 'precip_total') AS precip_total,
    min(value) FILTER (variable = 'pressure_msl') AS pressure_msl,
    min(value) FILTER (variable = 'pressure_surface') AS pressure_surface,
    min(value) FILTER (variable = 'sst') AS sst,
    min(value) FILTER (variable = 'temp_2m') AS temp_2m,
    min(value) FILTER (variable = 'wind_u_10m') AS wind_u_10m,
    min(value) FILTER (variable = 'wind_v_10m') AS wind_v_10m
FROM refine_weather
WHERE grid_lat IS NOT NULL AND grid_lon IS NOT NULL
GROUP BY ALL
