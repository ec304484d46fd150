-- uses: decode_stream_records
WITH accepted AS (
    SELECT * FROM decode_stream_records
    WHERE location <> '' AND parameter IN ('pm25', 'pm10') AND value IS NOT NULL AND timestamp <= arrived_at
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY location, parameter ORDER BY arrived_at, sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT
    sequence_number, location, parameter, timestamp, value,
    CASE WHEN value > 150 THEN 'raised' ELSE 'cleared' END AS transition
FROM accepted
QUALIFY (value > 150) <> lag(value > 150, 1, false) OVER (PARTITION BY location, parameter ORDER BY arrived_at, sequence_number)
