WITH RECURSIVE firsts AS (
    SELECT
        *, value * CASE WHEN unit = 'ppm' THEN 1000 ELSE 1 END AS pm25,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS measured
    FROM smoke_readings
    QUALIFY row_number() OVER (PARTITION BY location, parameter, timestamp ORDER BY arrived_at, record_id) = 1
), starts AS MATERIALIZED (
    SELECT row_number() OVER () AS parcel, * FROM (
        SELECT
            date_trunc('hour', measured) AS time, floor(latitude * 4 + 0.5) / 4 AS lat,
            coalesce(nullif(floor(longitude * 4 + 0.5) / 4, -180), 180) AS lon, avg(pm25) AS mean
        FROM firsts
        WHERE parameter = 'pm25' AND unit IN ('ug/m3', 'ppm') AND pm25 BETWEEN 0 AND 1000 AND measured IS NOT NULL
            AND isfinite(latitude) AND isfinite(longitude)
        GROUP BY ALL
    )
), winds AS MATERIALIZED (
    SELECT
        variable, value, round(latitude, 2) + 0 AS grid_lat,
        CASE WHEN round(longitude, 2) > 180 THEN round(longitude, 2) - 360 ELSE round(longitude, 2) + 0 END AS grid_lon,
        try_cast(forecast_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS valid,
        try_cast(cycle_date AS DATE) AS day, try_cast(cycle_hour AS INTEGER) AS hour
    FROM smoke_weather
    WHERE isfinite(value) AND day IS NOT NULL AND hour IS NOT NULL
), paths(parcel, step, time, lat, lon) AS (
    SELECT parcel, 0, time, lat, lon FROM starts
    UNION ALL
    SELECT
        parcel, step + 1, time - INTERVAL 1 HOUR, north,
        CASE WHEN east > 180 THEN east - 360 WHEN east <= -180 THEN east + 360 ELSE east END
    FROM (
        SELECT *, lat + 3.6 * -v / 111.195 AS north, lon + 3.6 * -u / (111.195 * cos(radians(lat))) AS east
        FROM (
            SELECT
                p.*,
                arg_max(value, (valid, day, hour, -value)) FILTER (variable = 'wind_u_10m') AS u,
                arg_max(value, (valid, day, hour, -value)) FILTER (variable = 'wind_v_10m') AS v
            FROM paths p
            JOIN winds ON grid_lat = floor(lat * 4 + 0.5) / 4
                AND grid_lon = coalesce(nullif(floor(lon * 4 + 0.5) / 4, -180), 180) AND valid <= time
            WHERE step < 12 AND abs(lat) <= 89
            GROUP BY ALL
        )
        WHERE u IS NOT NULL AND v IS NOT NULL
    )
)
SELECT
    floor(p.lat * 4 + 0.5) / 4 + 0 AS grid_lat, coalesce(nullif(floor(p.lon * 4 + 0.5) / 4, -180), 180) + 0 AS grid_lon,
    p.time::DATE AS day, count(*) AS visits, count(*) FILTER (round(mean, 6) > 150) AS hazardous_visits,
    avg(mean) AS mean_pm25
FROM paths p JOIN starts USING (parcel)
WHERE step > 0
GROUP BY ALL
