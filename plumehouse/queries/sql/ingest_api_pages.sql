-- uses: opened_pages
WITH results AS (
    SELECT page_id, parameter, unnest(items) AS item, unnest(range(len(items)))::INTEGER AS result_index
    FROM (SELECT *, json_extract(document, '$.results[*]') AS items FROM opened_pages)
    WHERE http_status = 200 AND parameter IS NOT NULL
)
SELECT
    page_id, result_index,
    'loc_' || CASE WHEN json_type(item, '$.locationsId') LIKE '%BIGINT' THEN item ->> '$.locationsId' ELSE 'unknown' END
        AS location,
    parameter,
    try_cast(item ->> '$.value' AS DOUBLE) AS value,
    'ug/m3' AS unit,
    CASE WHEN json_type(item, '$.datetime.utc') = 'VARCHAR' THEN item ->> '$.datetime.utc' ELSE '' END AS timestamp,
    try_cast((item -> '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((item -> '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
    '' AS country, '' AS city, 'api_poll' AS source_name
FROM results
WHERE json_type(item, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
