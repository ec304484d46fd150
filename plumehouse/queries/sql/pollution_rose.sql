-- uses: station_hour_weather
WITH sectored AS (
    SELECT
        station_id, pm25,
        (270 - degrees(atan2(wind_v_10m, wind_u_10m))) % 360 AS origin,
        CASE WHEN wind_speed < 0.5 THEN 'calm' WHEN origin < 22.5 THEN 'N' WHEN origin < 67.5 THEN 'NE'
            WHEN origin < 112.5 THEN 'E' WHEN origin < 157.5 THEN 'SE' WHEN origin < 202.5 THEN 'S'
            WHEN origin < 247.5 THEN 'SW' WHEN origin < 292.5 THEN 'W' WHEN origin < 337.5 THEN 'NW' ELSE 'N' END AS sector
    FROM station_hour_weather
)
SELECT
    station_id, sector, count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
    avg(pm25) AS mean_pm25, count(*) FILTER (round(pm25, 6) > 15) AS hours_above_guideline
FROM sectored
GROUP BY station_id, sector
