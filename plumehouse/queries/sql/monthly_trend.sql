-- uses: refine_history
SELECT
    date_trunc('month', timestamp)::DATE AS month_start, parameter, unit,
    count(*) AS readings, count(DISTINCT location_id) AS stations,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM refine_history
GROUP BY ALL
