-- Wide weather with a row for each of its eight variables, null values included.
-- uses: weather_wide
SELECT * FROM weather_wide
UNPIVOT INCLUDE NULLS (
    value FOR variable IN (dewpoint_2m, precip_total, pressure_msl, pressure_surface, sst, temp_2m, wind_u_10m, wind_v_10m)
)
