-- uses: hourly_means, dim_station
WITH high AS (
    SELECT country, city, parameter, hour_start, avg(mean_value) AS level
    FROM hourly_means JOIN dim_station USING (station_id)
    WHERE country <> '' AND city <> ''
    GROUP BY ALL
    HAVING round(avg(mean_value), 6) > CASE parameter WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 40 END
), islands AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY country, city, parameter ORDER BY hour_start)) AS island
    FROM high
)
SELECT
    country, city, parameter, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(*) AS hours, max(level) AS peak_level
FROM islands
GROUP BY country, city, parameter, island
HAVING count(*) >= 3
