-- uses: opened_records
WITH fields AS (
    SELECT
        sequence_number, arrived_at,
        [
            CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END
            FOR item IN json_extract(
                document, ['$.location', '$.parameter', '$.unit', '$.timestamp', '$.country', '$.city', '$.source_name']
            )
        ] AS texts,
        [try_cast(item::VARCHAR AS DOUBLE) FOR item IN json_extract(document, ['$.value', '$.latitude', '$.longitude'])]
            AS numbers
    FROM opened_records
    WHERE document IS NOT NULL
)
SELECT
    sequence_number, arrived_at, coalesce(texts[1], '') AS location, coalesce(texts[2], '') AS parameter,
    numbers[1] AS value, texts[3] AS unit,
    CASE WHEN regexp_full_match(texts[4], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(texts[4] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS timestamp,
    numbers[2] AS latitude, numbers[3] AS longitude, texts[5] AS country, texts[6] AS city, texts[7] AS source_name
FROM fields
