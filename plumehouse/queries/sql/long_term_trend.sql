-- uses: refine_history
WITH monthly AS (
    SELECT location_id, parameter, year, month, avg(value) AS mean
    FROM refine_history
    WHERE unit = 'ug/m3' AND value >= 0
    GROUP BY ALL
)
SELECT
    location_id, parameter, count(*) AS months,
    min(make_date(year, month, 1)) AS first_month, max(make_date(year, month, 1)) AS last_month,
    avg(mean) AS mean_level, regr_slope(mean, year - 2020 + month / 12) AS slope_per_year
FROM monthly
GROUP BY ALL
HAVING count(*) >= 3
