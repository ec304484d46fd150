-- uses: typed_readings
SELECT
    arrived_at::DATE AS ingest_date, source_name,
    count(*) AS records,
    count(*) FILTER (isfinite(raw_value) IS NOT TRUE) AS missing_values,
    count(*) FILTER ((isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE) AS missing_coordinates,
    count(*) FILTER (timestamp IS NULL) AS bad_timestamps,
    count(*) FILTER (parameter = 'pm25' AND isfinite(raw_value) AND (raw_value < 0 OR raw_value > 1000)) AS pm25_out_of_range,
    count(*) FILTER (arrived_at > timestamp + INTERVAL 2 HOUR) AS late_records,
    count(*) FILTER (delivery > 1) AS repeats
FROM typed_readings
GROUP BY ALL
