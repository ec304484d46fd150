-- uses: opened_records
SELECT
    sequence_number, arrived_at::DATE AS ingest_date,
    CASE WHEN document IS NULL THEN 'errors' ELSE 'archive' END AS destination,
    CASE WHEN document IS NULL THEN data ELSE regexp_extract(text, '(?s)\{.*\}') END AS payload
FROM opened_records
