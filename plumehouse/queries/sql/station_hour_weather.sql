-- uses: fact_asof_weather
SELECT
    station_id, date_trunc('hour', timestamp) AS hour_start,
    arg_min(latitude, record_id) AS latitude, arg_min(longitude, record_id) AS longitude,
    avg(value) AS pm25, max(value) AS pm25_max, avg(f.wind_u_10m) AS wind_u_10m, avg(f.wind_v_10m) AS wind_v_10m,
    sqrt(avg(f.wind_u_10m) ^ 2 + avg(f.wind_v_10m) ^ 2) AS wind_speed, avg(temp_2m) AS temp_2m
FROM fact_asof_weather f
WHERE parameter = 'pm25' AND unit = 'ug/m3' AND value BETWEEN 0 AND 1000
    AND f.wind_u_10m IS NOT NULL AND f.wind_v_10m IS NOT NULL
GROUP BY ALL
