-- uses: station_hour_weather, weather_wide
WITH RECURSIVE parcels(station_id, hour_start, step, position_time, latitude, longitude) AS (
    SELECT station_id, hour_start, 0, hour_start, latitude, longitude FROM station_hour_weather WHERE pm25_max > 150
    UNION ALL
    SELECT
        station_id, hour_start, step + 1, position_time + INTERVAL 1 HOUR, north,
        CASE WHEN east > 180 THEN east - 360 WHEN east <= -180 THEN east + 360 ELSE east END
    FROM (
        SELECT
            p.*,
            latitude + 3.6 * wind_v_10m / 111.195 AS north,
            longitude + 3.6 * wind_u_10m / (111.195 * cos(radians(latitude))) AS east
        FROM parcels p
        JOIN weather_wide ON grid_lat = floor(latitude * 4 + 0.5) / 4
            AND grid_lon = coalesce(nullif(floor(longitude * 4 + 0.5) / 4, -180), 180) AND forecast_time <= position_time
        WHERE step < 12 AND abs(latitude) <= 89 AND wind_u_10m IS NOT NULL AND wind_v_10m IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_id, hour_start
            ORDER BY forecast_time DESC, cycle_date DESC NULLS LAST, cycle_hour DESC NULLS LAST
        ) = 1
    )
)
SELECT * FROM parcels
