-- uses: inspected_history
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, reason, count(*) AS copies
FROM inspected_history
WHERE reason IS NOT NULL
GROUP BY ALL
