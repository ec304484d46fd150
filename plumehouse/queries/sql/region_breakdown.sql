-- uses: curated_fact
SELECT
    region, count(*) AS readings, count(*) / (SELECT count(*) FROM curated_fact) AS share,
    count(DISTINCT station_id) AS stations,
    avg(actual_value) FILTER (parameter = 'pm25' AND unit = 'ug/m3') AS mean_pm25,
    avg(forecast_value) AS mean_forecast_value
FROM curated_fact
GROUP BY region
