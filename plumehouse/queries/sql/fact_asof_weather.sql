-- uses: refine_readings, nearest_cells, weather_wide
WITH contributions AS (
    SELECT *
    FROM refine_readings JOIN nearest_cells USING (latitude, longitude) JOIN weather_wide USING (grid_lat, grid_lon)
    WHERE forecast_time BETWEEN timestamp - INTERVAL 24 HOUR AND timestamp
    QUALIFY row_number() OVER (
        PARTITION BY record_id, cell_rank ORDER BY forecast_time DESC, cycle_date DESC NULLS LAST, cycle_hour DESC NULLS LAST
    ) = 1
)
SELECT
    record_id, station_id, parameter, value, unit, timestamp, latitude, longitude,
    count(*)::INTEGER AS cells_used,
    sum(temp_2m * weight) / sum(weight) FILTER (temp_2m IS NOT NULL) AS temp_2m,
    sum(wind_u_10m * weight) / sum(weight) FILTER (wind_u_10m IS NOT NULL) AS wind_u_10m,
    sum(wind_v_10m * weight) / sum(weight) FILTER (wind_v_10m IS NOT NULL) AS wind_v_10m,
    sum(pressure_msl * weight) / sum(weight) FILTER (pressure_msl IS NOT NULL) AS pressure_msl,
    sum(precip_total * weight) / sum(weight) FILTER (precip_total IS NOT NULL) AS precip_total
FROM contributions
GROUP BY ALL
