-- uses: decode_stream_records, grid_cells, weather_wide
WITH located AS (
    SELECT *
    FROM (SELECT * FROM decode_stream_records WHERE parameter IN ('pm25', 'pm10') AND value > 150)
    LEFT JOIN grid_cells ON sqrt((latitude - grid_lat) ^ 2 + (longitude - grid_lon) ^ 2) <= 2
    QUALIFY row_number() OVER (
        PARTITION BY sequence_number ORDER BY sqrt((latitude - grid_lat) ^ 2 + (longitude - grid_lon) ^ 2), grid_lat, grid_lon
    ) = 1
)
SELECT
    sequence_number, location, parameter, value, forecast_time,
    sqrt(wind_u_10m ^ 2 + wind_v_10m ^ 2) AS wind_speed,
    CASE WHEN wind_speed > 0 THEN (450 - degrees(atan2(wind_v_10m, wind_u_10m))) % 360 END AS heading_deg
FROM located a
LEFT JOIN (SELECT * FROM weather_wide WHERE wind_u_10m IS NOT NULL AND wind_v_10m IS NOT NULL) w
    ON w.grid_lat = a.grid_lat AND w.grid_lon = a.grid_lon AND forecast_time BETWEEN timestamp - INTERVAL 24 HOUR AND timestamp
QUALIFY row_number() OVER (
    PARTITION BY sequence_number ORDER BY forecast_time DESC, cycle_date DESC NULLS LAST, cycle_hour DESC NULLS LAST
) = 1
