-- uses: refine_readings
SELECT
    station_id, parameter, date_trunc('hour', timestamp) AS hour_start,
    count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value
FROM refine_readings
WHERE timestamp IS NOT NULL AND unit = 'ug/m3' AND value >= 0
GROUP BY ALL
