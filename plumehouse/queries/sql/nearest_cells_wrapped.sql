-- uses: sensor_positions, grid_cells, nearest_cells
WITH pairs AS (
    SELECT
        latitude, longitude, grid_lat, grid_lon,
        least(abs(longitude - grid_lon) % 360, 360 - abs(longitude - grid_lon) % 360) AS east,
        sqrt((latitude - grid_lat) * (latitude - grid_lat) + east * east) AS dist_deg
    FROM sensor_positions
    JOIN grid_cells ON grid_lat BETWEEN latitude - 3 AND latitude + 3
)
SELECT
    latitude, longitude,
    row_number() OVER (PARTITION BY latitude, longitude ORDER BY p.dist_deg, grid_lat, grid_lon)::INTEGER AS cell_rank,
    grid_lat, grid_lon, p.dist_deg,
    12742 * asin(sqrt(sin(radians(grid_lat - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(grid_lat)) * sin(radians(east) / 2) ^ 2)) AS distance_km,
    flat.weight IS NULL AS newly_chosen
FROM pairs p
LEFT JOIN (SELECT latitude, longitude, grid_lat, grid_lon, weight FROM nearest_cells) flat
    USING (latitude, longitude, grid_lat, grid_lon)
WHERE p.dist_deg <= 2
QUALIFY cell_rank <= 4
