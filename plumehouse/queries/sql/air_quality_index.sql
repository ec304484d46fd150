-- uses: hourly_means
WITH bands(parameter, low, high, low_index, high_index) AS (
    -- PM2.5 is in tenths of a unit.
    VALUES ('pm25', 0, 120, 0, 50), ('pm25', 121, 354, 51, 100), ('pm25', 355, 554, 101, 150),
        ('pm25', 555, 1504, 151, 200), ('pm25', 1505, 2504, 201, 300), ('pm25', 2505, 3504, 301, 400),
        ('pm25', 3505, 5004, 401, 500),
        ('pm10', 0, 54, 0, 50), ('pm10', 55, 154, 51, 100), ('pm10', 155, 254, 101, 150), ('pm10', 255, 354, 151, 200),
        ('pm10', 355, 424, 201, 300), ('pm10', 425, 504, 301, 400), ('pm10', 505, 604, 401, 500)
), days AS (
    SELECT
        station_id, hour_start::DATE AS day, parameter, avg(mean_value) AS level,
        floor(round(avg(mean_value) * CASE parameter WHEN 'pm25' THEN 10 ELSE 1 END, 6)) AS steps
    FROM hourly_means
    WHERE parameter IN ('pm25', 'pm10')
    GROUP BY 1, 2, 3
    HAVING count(*) >= 18
), rated AS (
    SELECT days.*, coalesce(round(low_index + (steps - low) * (high_index - low_index) / (high - low)), 500)::INT AS rating
    FROM days LEFT JOIN bands ON bands.parameter = days.parameter AND steps BETWEEN low AND high
)
SELECT
    station_id, day,
    max(level) FILTER (parameter = 'pm25') AS pm25, max(level) FILTER (parameter = 'pm10') AS pm10,
    max(rating) FILTER (parameter = 'pm25') AS pm25_index, max(rating) FILTER (parameter = 'pm10') AS pm10_index,
    max(rating) AS aqi,
    CASE
        WHEN max(rating) > 300 THEN 'hazardous'
        WHEN max(rating) > 200 THEN 'very_unhealthy'
        WHEN max(rating) > 150 THEN 'unhealthy'
        WHEN max(rating) > 100 THEN 'unhealthy_for_sensitive_groups'
        WHEN max(rating) > 50 THEN 'moderate'
        ELSE 'good'
    END AS category,
    first(parameter ORDER BY rating DESC, parameter DESC) AS main_pollutant
FROM rated
GROUP BY station_id, day
