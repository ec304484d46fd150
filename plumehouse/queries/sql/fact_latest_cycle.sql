-- uses: refine_readings, weather_wide, cells_within_radius
WITH newest AS (
    SELECT * FROM weather_wide
    WHERE cycle_date IS NOT NULL AND cycle_hour IS NOT NULL
    QUALIFY rank() OVER (ORDER BY cycle_date DESC, cycle_hour DESC) = 1
), chosen AS (
    SELECT
        latitude, longitude, grid_lat, grid_lon,
        12742 * asin(sqrt(sin(radians(grid_lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(grid_lat)) * sin(radians(grid_lon - longitude) / 2) ^ 2)) AS km,
        CASE WHEN km > 0 THEN 1 / km ^ 2 ELSE 1 END AS w
    FROM cells_within_radius SEMI JOIN newest USING (grid_lat, grid_lon)
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY dist_deg, grid_lat, grid_lon) <= 4
)
SELECT
    record_id, station_id, parameter, value AS actual_value, cycle_date, cycle_hour,
    sum(dewpoint_2m * w) / sum(w) FILTER (dewpoint_2m IS NOT NULL) AS forecast_dewpoint_2m,
    sum(precip_total * w) / sum(w) FILTER (precip_total IS NOT NULL) AS forecast_precip_total,
    sum(pressure_msl * w) / sum(w) FILTER (pressure_msl IS NOT NULL) AS forecast_pressure_msl,
    sum(pressure_surface * w) / sum(w) FILTER (pressure_surface IS NOT NULL) AS forecast_pressure_surface,
    sum(sst * w) / sum(w) FILTER (sst IS NOT NULL) AS forecast_sst,
    sum(temp_2m * w) / sum(w) FILTER (temp_2m IS NOT NULL) AS forecast_temp_2m,
    sum(wind_u_10m * w) / sum(w) FILTER (wind_u_10m IS NOT NULL) AS forecast_wind_u_10m,
    sum(wind_v_10m * w) / sum(w) FILTER (wind_v_10m IS NOT NULL) AS forecast_wind_v_10m
FROM refine_readings JOIN chosen USING (latitude, longitude) JOIN newest USING (grid_lat, grid_lon)
GROUP BY ALL
