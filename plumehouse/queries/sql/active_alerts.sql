-- uses: refine_readings
WITH current_run AS (
    SELECT * FROM refine_readings
    WHERE timestamp IS NOT NULL AND parameter IN ('pm25', 'pm10')
    QUALIFY min(value) OVER (PARTITION BY location, parameter ORDER BY timestamp DESC, record_id DESC) > 150
)
SELECT
    location, parameter, first(r.value ORDER BY timestamp DESC, record_id DESC) AS value,
    max(timestamp) AS last_timestamp, min(timestamp) AS active_since, count(*) AS readings, max(r.value) AS peak_value
FROM current_run r
GROUP BY ALL
