-- uses: refine_history
SELECT
    CASE WHEN grouping(h.parameter) = 1 THEN 'all' ELSE 'parameter' END AS scope,
    coalesce(h.parameter, '') AS parameter,
    count(*) AS readings, count(DISTINCT location_id) AS stations,
    min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date,
    count(DISTINCT year) AS years, count(DISTINCT (location_id, timestamp::DATE)) AS station_days
FROM refine_history h
GROUP BY ROLLUP (h.parameter)
