-- uses: archived_readings
WITH firsts AS (
    SELECT *, texts[2] = 'pm25' AND texts[3] = 'ppm' AS in_ppm
    FROM archived_readings
    QUALIFY row_number() OVER (PARTITION BY texts[1], texts[2], texts[4] ORDER BY arrived_at, sequence_number) = 1
)
SELECT
    sequence_number AS record_id, concat_ws('_', texts[1], texts[5]) AS station_id,
    texts[1] AS location, texts[2] AS parameter,
    CASE WHEN in_ppm THEN numbers[1] * 1000 ELSE numbers[1] END AS value,
    CASE WHEN in_ppm THEN 'ug/m3' ELSE texts[3] END AS unit,
    CASE WHEN regexp_full_match(texts[4], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(texts[4] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS timestamp,
    numbers[2] AS latitude, numbers[3] AS longitude, texts[5] AS country, texts[6] AS city, texts[7] AS source_name
FROM firsts
WHERE isfinite(numbers[1]) AND isfinite(numbers[2]) AND isfinite(numbers[3])
