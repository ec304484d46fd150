SELECT
    arrived_at::DATE AS ingest_date, location, count(*) AS estimated_records,
    (sum(count(*)) OVER (PARTITION BY arrived_at::DATE))::BIGINT AS day_records
FROM raw_readings
GROUP BY 1, 2
QUALIFY estimated_records * 100 >= day_records
