-- uses: fact_asof_weather
WITH usable AS (
    SELECT *, sqrt(wind_u_10m ^ 2 + wind_v_10m ^ 2) AS wind_speed FROM fact_asof_weather WHERE unit = 'ug/m3' AND value >= 0
)
SELECT
    station_id, parameter, driver, count(*) AS pairs,
    CASE WHEN least(max(value) - min(value), max(x) - min(x)) >= 0.001 THEN corr(value, x) END AS correlation,
    CASE WHEN least(max(value) - min(value), max(x) - min(x)) >= 0.001 THEN regr_slope(value, x) END AS slope
FROM usable UNPIVOT (x FOR driver IN (temp_2m, pressure_msl, precip_total, wind_speed))
GROUP BY ALL
HAVING count(*) >= 24
