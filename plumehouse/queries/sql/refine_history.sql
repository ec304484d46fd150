-- uses: inspected_history
SELECT
    site AS location_id, sensor AS sensors_id, location, instant AS timestamp,
    numbers[3] AS latitude, numbers[4] AS longitude, parameter,
    CASE WHEN units = 'µg/m³' THEN 'ug/m3' ELSE units END AS unit,
    numbers[2] AS value, year(instant)::INTEGER AS year, month(instant)::INTEGER AS month
FROM inspected_history
WHERE reason IS NULL
