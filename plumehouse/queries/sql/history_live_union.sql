-- uses: refine_history, refine_readings
WITH combined AS (
    SELECT location, parameter, timestamp, value, unit, 'live' AS origin, record_id
    FROM refine_readings
    WHERE timestamp IS NOT NULL
    UNION ALL
    SELECT
        'loc_' || location_id, parameter, timestamp,
        CASE WHEN parameter = 'pm25' AND unit = 'ppm' THEN value * 1000 ELSE value END,
        CASE WHEN parameter = 'pm25' AND unit = 'ppm' THEN 'ug/m3' ELSE unit END,
        'history', NULL
    FROM refine_history
)
SELECT location, parameter, timestamp, value, unit, origin, min(origin) OVER reading <> max(origin) OVER reading AS in_both
FROM combined
WINDOW reading AS (PARTITION BY location, parameter, timestamp)
QUALIFY row_number() OVER (reading ORDER BY record_id NULLS LAST, value, unit NULLS LAST) = 1
