-- Every archive row with its typed values and the reason, if any, for rejecting it.
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(location_id, ' *[+-]?\d+ *') THEN try_cast(location_id AS BIGINT) END AS site,
        CASE WHEN regexp_full_match(sensors_id, ' *[+-]?\d+ *') THEN try_cast(sensors_id AS BIGINT) END AS sensor,
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant,
        [
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(t AS DOUBLE))
                THEN try_cast(t AS DOUBLE) END
            FOR t IN [parameter, value, lat, lon]
        ] AS numbers
    FROM history_rows
)
SELECT
    *,
    CASE
        WHEN numbers[1] IS NOT NULL THEN 'misaligned'
        WHEN parameter IS NULL OR parameter = '' THEN 'no_parameter'
        WHEN site IS NULL THEN 'bad_location_id'
        WHEN instant IS NULL THEN 'bad_datetime'
        WHEN numbers[2] IS NULL THEN 'bad_value'
        WHEN numbers[2] = -999 THEN 'sentinel'
    END AS reason
FROM typed
