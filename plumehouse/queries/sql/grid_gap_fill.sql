-- uses: grid_cells, weather_wide
WITH RECURSIVE adjacent AS (
    SELECT a.grid_lat, a.grid_lon, b.grid_lat AS next_lat, b.grid_lon AS next_lon
    FROM grid_cells a JOIN grid_cells b ON b.grid_lat BETWEEN a.grid_lat - 1 AND a.grid_lat + 1
    WHERE (a.grid_lon = b.grid_lon AND round(abs(a.grid_lat - b.grid_lat), 2) = 0.25)
        OR (a.grid_lat = b.grid_lat AND round(abs(a.grid_lon - b.grid_lon), 2) IN (0.25, 359.75))
), analyses AS (
    SELECT c.cycle_date, c.cycle_hour, g.grid_lat, g.grid_lon, w.temp_2m
    FROM (SELECT DISTINCT cycle_date, cycle_hour FROM weather_wide) c
    JOIN grid_cells g ON c.cycle_date IS NOT NULL AND c.cycle_hour IS NOT NULL
    LEFT JOIN weather_wide w ON w.grid_lat = g.grid_lat AND w.grid_lon = g.grid_lon AND w.cycle_date = c.cycle_date
        AND w.cycle_hour = c.cycle_hour AND w.forecast_time = c.cycle_date + to_hours(c.cycle_hour)
), grids AS (
    SELECT 0 AS step, *, CASE WHEN temp_2m IS NOT NULL THEN 0 END AS fill_round FROM analyses
    UNION ALL
    SELECT * FROM (
        SELECT
            g.step + 1 AS next_step, g.cycle_date, g.cycle_hour, g.grid_lat, g.grid_lon,
            coalesce(g.temp_2m, avg(n.temp_2m)),
            coalesce(g.fill_round, CASE WHEN count(n.temp_2m) > 0 THEN g.step + 1 END) AS filled_in
        FROM grids g
        LEFT JOIN adjacent a ON a.grid_lat = g.grid_lat AND a.grid_lon = g.grid_lon
        LEFT JOIN grids n ON n.grid_lat = a.next_lat AND n.grid_lon = a.next_lon
            AND n.cycle_date = g.cycle_date AND n.cycle_hour = g.cycle_hour
        GROUP BY g.step, g.cycle_date, g.cycle_hour, g.grid_lat, g.grid_lon, g.temp_2m, g.fill_round
    )
    QUALIFY max(filled_in) OVER () = next_step
)
SELECT cycle_date, cycle_hour, grid_lat, grid_lon, temp_2m, fill_round
FROM grids
WHERE step = (SELECT max(step) FROM grids) AND fill_round IS DISTINCT FROM 0
