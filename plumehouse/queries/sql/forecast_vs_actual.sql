-- uses: curated_fact
SELECT
    event_date, parameter, count(*) AS readings, avg(actual_value) AS mean_actual, avg(forecast_value) AS mean_forecast,
    CASE WHEN least(max(actual_value) - min(actual_value), max(forecast_value) - min(forecast_value)) >= 1e-6
        THEN corr(actual_value, forecast_value) END AS correlation
FROM curated_fact
WHERE event_date IS NOT NULL AND forecast_value IS NOT NULL AND unit = 'ug/m3'
GROUP BY ALL
