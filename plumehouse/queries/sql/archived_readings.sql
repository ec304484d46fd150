-- uses: opened_records
-- The fields of every archived object: location, parameter, unit, timestamp, country, city and source; value and position.
SELECT
    sequence_number, arrived_at,
    [
        CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END
        FOR item IN json_extract(
            document, ['$.location', '$.parameter', '$.unit', '$.timestamp', '$.country', '$.city', '$.source_name']
        )
    ] AS texts,
    [try_cast(item AS DOUBLE) FOR item IN json_extract_string(document, ['$.value', '$.latitude', '$.longitude'])]
        AS numbers
FROM opened_records
WHERE document IS NOT NULL
