-- uses: opened_records, hazard_alerts_stream
SELECT
    arrived_at::DATE AS ingest_date, partition_key, count(document) AS archived, count(*) - count(document) AS dead_lettered,
    count(subject) AS alerts, max(sequence_number) AS last_sequence_number
FROM opened_records LEFT JOIN hazard_alerts_stream USING (sequence_number)
GROUP BY ALL
