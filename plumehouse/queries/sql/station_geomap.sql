-- uses: refine_history
WITH located AS (
    SELECT location_id, latitude, longitude
    FROM refine_history
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY timestamp DESC, latitude, longitude) = 1
), sites AS (
    SELECT location_id, count(*) AS readings, avg(value) FILTER (parameter = 'pm25' AND unit = 'ug/m3') AS mean_pm25
    FROM refine_history
    GROUP BY ALL
)
SELECT
    location_id, latitude, longitude, readings, mean_pm25,
    CASE WHEN round(mean_pm25, 6) > 55 THEN 'red' WHEN round(mean_pm25, 6) >= 35 THEN 'orange'
        WHEN round(mean_pm25, 6) >= 12 THEN 'yellow' WHEN mean_pm25 IS NOT NULL THEN 'green' END AS colour
FROM sites LEFT JOIN located USING (location_id)
