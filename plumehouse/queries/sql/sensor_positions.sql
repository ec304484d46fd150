-- uses: refine_readings, region_boxes
SELECT latitude, longitude, coalesce(arg_min(box, priority), 'other') AS region
FROM (SELECT DISTINCT latitude, longitude FROM refine_readings)
LEFT JOIN region_boxes ON latitude > south AND latitude < north AND longitude > west AND longitude < east
GROUP BY ALL
