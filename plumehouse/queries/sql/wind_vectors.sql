-- uses: weather_wide
SELECT
    grid_lat, grid_lon, forecast_time, cycle_date, cycle_hour,
    sqrt(wind_u_10m ^ 2 + wind_v_10m ^ 2) AS wind_speed,
    CASE WHEN wind_speed > 0 THEN (270 - degrees(atan2(wind_v_10m, wind_u_10m))) % 360 END AS wind_from_deg
FROM weather_wide
WHERE wind_u_10m IS NOT NULL AND wind_v_10m IS NOT NULL
