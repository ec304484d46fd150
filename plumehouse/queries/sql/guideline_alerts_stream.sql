-- uses: decode_stream_records, pollutants, region_boxes
WITH converted AS (
    SELECT * REPLACE (CASE WHEN unit = 'ppm' THEN value * 1000 ELSE value END AS value)
    FROM decode_stream_records
    WHERE unit = 'ug/m3' OR (parameter = 'pm25' AND unit = 'ppm')
)
SELECT
    sequence_number, location, parameter, value, safe_threshold, value / safe_threshold AS times_threshold, health_category,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'unknown' ELSE coalesce((
        SELECT arg_min(box, priority) FROM region_boxes
        WHERE latitude > south AND latitude < north AND longitude > west AND longitude < east
    ), 'other') END AS region
FROM converted JOIN pollutants ON pollutant_code = parameter
WHERE value > safe_threshold
