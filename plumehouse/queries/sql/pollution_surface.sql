-- uses: daily_pm25, dim_station, cells_within_radius
WITH chosen AS (
    SELECT
        grid_lat, grid_lon, day, daily_mean,
        row_number() OVER (PARTITION BY grid_lat, grid_lon, day ORDER BY dist_deg, station_id) AS place,
        12742 * asin(sqrt(sin(radians(grid_lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(grid_lat)) * sin(radians(grid_lon - longitude) / 2) ^ 2)) AS km,
        CASE WHEN km > 0 THEN 1 / km ^ 2 ELSE 1 END AS weight
    FROM daily_pm25 JOIN dim_station USING (station_id) JOIN cells_within_radius USING (latitude, longitude)
    QUALIFY place <= 4
)
SELECT
    grid_lat, grid_lon, day, count(*)::INTEGER AS stations_used,
    sum(daily_mean * weight) / sum(weight) AS pm25, min(km) FILTER (place = 1) AS nearest_km
FROM chosen
GROUP BY ALL
