-- uses: typed_weather
WITH smallest AS (
    SELECT
        grid_lat, grid_lon, variable, forecast_time,
        (epoch_us(forecast_time) - epoch_us(cycle_date + to_hours(cycle_hour))) / 3.6e9 AS ahead,
        min(value) AS value
    FROM typed_weather
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    variable, f.ahead::INTEGER AS lead_hours, count(*) AS pairs,
    avg(f.value - a.value) AS bias, avg(abs(f.value - a.value)) AS mae, sqrt(avg((f.value - a.value) ^ 2)) AS rmse
FROM smallest f JOIN smallest a USING (grid_lat, grid_lon, variable, forecast_time)
WHERE a.ahead = 0 AND f.ahead > 0 AND f.ahead = floor(f.ahead)
GROUP BY ALL
