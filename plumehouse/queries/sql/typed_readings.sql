-- Every raw reading, typed and converted, with its place among the deliveries of the same reading.
SELECT
    record_id, arrived_at,
    concat_ws('_', location, country) AS station_id,
    location, parameter,
    CASE WHEN parameter = 'pm25' AND r.unit = 'ppm' THEN r.value * 1000 ELSE r.value END AS value,
    CASE WHEN parameter = 'pm25' AND r.unit = 'ppm' THEN 'ug/m3' ELSE r.unit END AS unit,
    CASE WHEN regexp_full_match(r.timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(r.timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS timestamp,
    latitude, longitude, country, city, source_name,
    r.value AS raw_value,
    coalesce(isfinite(r.value) AND isfinite(latitude) AND isfinite(longitude), false) AS usable,
    row_number() OVER (PARTITION BY location, parameter, r.timestamp ORDER BY arrived_at, record_id) AS delivery
FROM raw_readings r
