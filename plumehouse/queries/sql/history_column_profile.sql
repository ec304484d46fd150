-- uses: inspected_history
WITH cells AS (
    SELECT 'location_id' AS column_name, location_id AS text, site IS NULL AS untyped FROM inspected_history
    UNION ALL SELECT 'sensors_id', sensors_id, sensor IS NULL FROM inspected_history
    UNION ALL SELECT 'location', location, false FROM inspected_history
    UNION ALL SELECT 'datetime', datetime, instant IS NULL FROM inspected_history
    UNION ALL SELECT 'lat', lat, numbers[3] IS NULL FROM inspected_history
    UNION ALL SELECT 'lon', lon, numbers[4] IS NULL FROM inspected_history
    UNION ALL SELECT 'parameter', parameter, false FROM inspected_history
    UNION ALL SELECT 'units', units, false FROM inspected_history
    UNION ALL SELECT 'value', value, numbers[2] IS NULL FROM inspected_history
)
SELECT
    column_name, meant_type,
    count(untyped) AS total_rows,
    count(untyped) FILTER (coalesce(text, '') = '') AS missing_rows,
    count(untyped) FILTER (text <> '' AND untyped) AS unreadable_rows
FROM (
    VALUES ('location_id', 'bigint'), ('sensors_id', 'bigint'), ('location', 'string'), ('datetime', 'timestamp'),
        ('lat', 'double'), ('lon', 'double'), ('parameter', 'string'), ('units', 'string'), ('value', 'double')
) AS meant(column_name, meant_type)
LEFT JOIN cells USING (column_name)
GROUP BY ALL
