-- Every real forecast row, typed and placed on the grid.
WITH typed AS (
    SELECT
        variable,
        CASE WHEN isfinite(value) THEN value END AS value,
        CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
        CASE WHEN regexp_full_match(forecast_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(forecast_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS forecast_time,
        try_cast(cycle_date AS DATE) AS cycle_date,
        try_cast(cycle_hour AS INTEGER) AS cycle_hour
    FROM raw_weather
    WHERE variable <> 'grib_chunk'
)
SELECT
    *,
    round(latitude, 2) + 0 AS grid_lat,
    CASE WHEN round(longitude, 2) > 180 THEN round(longitude, 2) - 360 ELSE round(longitude, 2) + 0 END AS grid_lon
FROM typed
