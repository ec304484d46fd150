-- uses: refine_readings, refine_weather
WITH outcomes(table_name, check_name, fails) AS (
    SELECT 'readings', 'null_value', value IS NULL FROM refine_readings
    UNION ALL SELECT 'readings', 'null_timestamp', timestamp IS NULL FROM refine_readings
    UNION ALL SELECT 'readings', 'null_coordinates', latitude IS NULL OR longitude IS NULL FROM refine_readings
    UNION ALL SELECT 'readings', 'pm25_out_of_range', parameter = 'pm25' AND (value < 0 OR value > 1000) FROM refine_readings
    UNION ALL SELECT 'weather', 'null_value', value IS NULL FROM refine_weather
)
SELECT table_name, check_name, count(*) FILTER (fails) AS bad_rows, count(*) AS total_rows
FROM outcomes
GROUP BY ALL
HAVING bad_rows > 0
