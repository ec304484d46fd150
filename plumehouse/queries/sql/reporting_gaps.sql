-- uses: refine_readings
SELECT
    location, parameter,
    lag(timestamp) OVER (PARTITION BY location, parameter ORDER BY timestamp) AS gap_start,
    timestamp AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM refine_readings
WHERE timestamp IS NOT NULL
QUALIFY gap_hours > 2
