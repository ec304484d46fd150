-- uses: decode_stream_records
SELECT
    sequence_number, location, parameter, value,
    'Hazardous AQI Alert: ' || location AS subject,
    'Hazardous ' || parameter || ' reading of ' || value || ' detected in ' || location AS message
FROM decode_stream_records
WHERE parameter IN ('pm25', 'pm10') AND value > 150
