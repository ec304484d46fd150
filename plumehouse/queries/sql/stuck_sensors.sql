-- uses: refine_readings
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY location, parameter ORDER BY timestamp, record_id)
        - row_number() OVER (PARTITION BY location, parameter, value ORDER BY timestamp, record_id) AS island
    FROM refine_readings
    WHERE timestamp IS NOT NULL
)
SELECT location, parameter, min(timestamp) AS run_start, max(timestamp) AS run_end, value, count(*) AS readings
FROM islands
GROUP BY location, parameter, value, island
HAVING readings >= 6 AND run_end >= run_start + INTERVAL 5 HOUR
