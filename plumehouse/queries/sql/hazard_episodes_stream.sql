-- uses: dedupe_stream
WITH hazards AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY location ORDER BY timestamp) + INTERVAL 2 HOUR AS after_pause
    FROM dedupe_stream
    WHERE parameter IN ('pm25', 'pm10') AND value > 150
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY location ORDER BY timestamp) AS episode FROM hazards
)
SELECT location, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings, max(value) AS peak_value
FROM numbered
GROUP BY location, episode
