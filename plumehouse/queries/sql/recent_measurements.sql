-- uses: curated_fact
SELECT
    (row_number() OVER (ORDER BY reading_timestamp DESC, record_id))::INTEGER AS recency_rank,
    record_id, station_id, parameter, actual_value, unit, reading_timestamp, forecast_value, region
FROM curated_fact
WHERE reading_timestamp IS NOT NULL
QUALIFY recency_rank <= 100
