-- uses: refine_readings
SELECT station_id, timestamp::DATE AS day, avg(value) AS daily_mean
FROM refine_readings
WHERE timestamp IS NOT NULL AND parameter = 'pm25' AND unit = 'ug/m3' AND value BETWEEN 0 AND 1000
GROUP BY ALL
