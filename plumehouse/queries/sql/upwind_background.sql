-- uses: station_hour_weather
WITH pairs AS (
    SELECT
        s.*, o.pm25 AS other_pm25,
        radians(s.latitude) AS here, radians(o.latitude) AS there, radians(o.longitude - s.longitude) AS apart,
        12742 * asin(least(1, sqrt(sin((there - here) / 2) ^ 2 + cos(here) * cos(there) * sin(apart / 2) ^ 2))) AS km,
        atan2(sin(apart) * cos(there), cos(here) * sin(there) - sin(here) * cos(there) * cos(apart)) AS bearing
    FROM station_hour_weather s
    JOIN station_hour_weather o ON o.hour_start = s.hour_start AND abs(o.latitude - s.latitude) < 1
    WHERE s.wind_speed >= 0.5
)
SELECT
    station_id, hour_start, pm25, count(*) AS upwind_stations, avg(other_pm25) AS background_pm25,
    pm25 - background_pm25 AS local_pm25
FROM pairs
WHERE km > 0 AND km <= 25 AND cos(bearing - atan2(-wind_u_10m, -wind_v_10m)) >= cos(radians(45))
GROUP BY 1, 2, 3
