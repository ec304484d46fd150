-- uses: refine_readings
SELECT
    parameter, (row_number() OVER (PARTITION BY parameter ORDER BY timestamp DESC, record_id))::INTEGER AS recency_rank,
    record_id, location, value, unit, timestamp
FROM refine_readings
WHERE timestamp IS NOT NULL AND parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')
QUALIFY recency_rank <= 50
