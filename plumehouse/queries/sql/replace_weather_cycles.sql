-- uses: refine_weather, decode_all_cycles
WITH delivery AS (
    SELECT variable, CASE WHEN isfinite(value) THEN value END AS finite, cycle_date::DATE AS day, cycle_hour::INTEGER AS hour
    FROM decode_all_cycles
    QUALIFY row_number() OVER (
        PARTITION BY CASE WHEN isfinite(latitude) THEN latitude END, CASE WHEN isfinite(longitude) THEN longitude END,
            variable, cycle_date, cycle_hour
        ORDER BY forecast_time, finite NULLS LAST
    ) = 1
), delivered AS (
    SELECT day, hour, count(*) AS size, avg(finite) FILTER (variable = 'temp_2m') AS mean FROM delivery GROUP BY ALL
), kept AS (
    SELECT cycle_date AS day, cycle_hour AS hour, count(*) AS size, avg(value) FILTER (variable = 'temp_2m') AS mean
    FROM refine_weather
    GROUP BY ALL
)
SELECT
    day AS cycle_date, hour AS cycle_hour,
    CASE WHEN k.size IS NULL THEN 'added' WHEN d.size IS NULL THEN 'kept' ELSE 'replaced' END AS action,
    coalesce(k.size, 0) AS rows_before,
    coalesce(d.size, k.size) AS rows_after,
    CASE WHEN d.size IS NULL THEN k.mean ELSE d.mean END AS mean_temp_2m
FROM kept k FULL JOIN delivered d USING (day, hour)
