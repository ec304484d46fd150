-- uses: weather_values
WITH used AS (
    SELECT cycle_date + to_hours(cycle_hour) AS cycle_start, variable, value, [grid_lat, grid_lon] AS cell
    FROM weather_values
    WHERE cycle_date IS NOT NULL AND cycle_hour IN (0, 6, 12, 18)
), expected AS (
    SELECT unnest(generate_series(min(cycle_start), max(cycle_start), INTERVAL 6 HOUR)) AS cycle_start, variable,
        count(DISTINCT cell) AS cells_expected
    FROM used
    GROUP BY variable
)
SELECT
    cycle_start, variable, cells_expected,
    count(DISTINCT cell) FILTER (value IS NOT NULL) AS cells_with_value,
    cells_with_value / cells_expected AS completeness
FROM expected LEFT JOIN used USING (cycle_start, variable)
GROUP BY 1, 2, 3
