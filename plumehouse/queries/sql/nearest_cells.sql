-- uses: cells_within_radius
WITH ranked AS (
    SELECT
        latitude, longitude,
        row_number() OVER (PARTITION BY latitude, longitude ORDER BY dist_deg, grid_lat, grid_lon)::INTEGER AS cell_rank,
        grid_lat, grid_lon, dist_deg,
        12742 * asin(sqrt(sin(radians(grid_lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(grid_lat)) * sin(radians(grid_lon - longitude) / 2) ^ 2)) AS distance_km
    FROM cells_within_radius
)
SELECT *, CASE WHEN distance_km > 0 THEN 1 / distance_km ^ 2 ELSE 1 END AS weight FROM ranked WHERE cell_rank <= 4
