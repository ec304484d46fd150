-- uses: refine_history, pollutants
WITH hourly AS (
    SELECT location_id, parameter, safe_threshold, date_trunc('hour', timestamp) AS hour, avg(value) AS mean
    FROM refine_history h JOIN pollutants ON parameter = pollutant_code
    WHERE h.unit = 'ug/m3' AND value >= 0
    GROUP BY ALL
), daily AS (
    SELECT location_id, parameter, safe_threshold, hour::DATE AS day, avg(mean) AS mean
    FROM hourly
    GROUP BY ALL
    HAVING count(*) >= 18
)
SELECT
    location_id, parameter, year(day)::INTEGER AS year, count(*) AS valid_days,
    avg(mean) AS annual_mean, max(mean) AS worst_daily_mean,
    count(*) FILTER (round(mean, 6) > safe_threshold) AS exceedance_days
FROM daily
GROUP BY ALL
