-- uses: decode_stream_records
SELECT location, parameter, timestamp, sequence_number, arrived_at, value, unit
FROM decode_stream_records
WHERE location <> '' AND parameter <> '' AND value IS NOT NULL
    AND arrived_at BETWEEN timestamp AND timestamp + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY location, parameter, timestamp ORDER BY arrived_at, sequence_number) = 1
