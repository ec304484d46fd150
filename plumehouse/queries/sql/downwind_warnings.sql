-- uses: station_hour_weather, dim_station
WITH pairs AS (
    SELECT
        s.*, t.station_id AS target_station_id,
        radians(s.latitude) AS here, radians(t.latitude) AS there, radians(t.longitude - s.longitude) AS apart,
        12742 * asin(least(1, sqrt(sin(radians(t.latitude - s.latitude) / 2) ^ 2 + cos(here) * cos(there) * sin(apart / 2) ^ 2)))
            AS distance_km,
        atan2(sin(apart) * cos(there), cos(here) * sin(there) - sin(here) * cos(there) * cos(apart)) AS bearing
    FROM station_hour_weather s
    JOIN dim_station t ON t.latitude BETWEEN s.latitude - 1 AND s.latitude + 1 AND t.station_id <> s.station_id
    WHERE pm25_max > 150 AND wind_speed >= 0.5
)
SELECT
    station_id AS source_station_id, hour_start, target_station_id, pm25_max AS source_pm25, distance_km,
    distance_km / (3.6 * wind_speed) AS eta_hours
FROM pairs
WHERE distance_km > 0 AND distance_km <= 100 AND cos(bearing - atan2(wind_u_10m, wind_v_10m)) >= cos(radians(30))
