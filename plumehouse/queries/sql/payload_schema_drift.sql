-- uses: opened_records
WITH expected(field_name, expected_type) AS (
    SELECT unnest(['value', 'latitude', 'longitude']), 'number'
    UNION ALL
    SELECT unnest(['location', 'parameter', 'unit', 'timestamp', 'country', 'city', 'source_name']), 'string'
), fields AS (
    SELECT arrived_at, document,
        unnest(list_distinct(json_keys(document) || (SELECT list(field_name) FROM expected))) AS field_name
    FROM opened_records
    WHERE document IS NOT NULL
), observations AS (
    SELECT
        arrived_at, field_name, json_type(document, '/' || field_name) AS kind,
        CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS found_type
    FROM fields
)
SELECT
    field_name, found_type, expected_type,
    CASE WHEN expected_type IS NULL THEN 'unexpected' WHEN found_type IN ('missing', 'null') THEN 'absent'
        WHEN found_type = expected_type THEN 'ok' ELSE 'wrong_type' END AS status,
    count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM observations LEFT JOIN expected USING (field_name)
GROUP BY ALL
