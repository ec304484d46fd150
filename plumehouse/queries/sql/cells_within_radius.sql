-- uses: sensor_positions, grid_cells
SELECT
    latitude, longitude, grid_lat, grid_lon,
    sqrt((latitude - grid_lat) * (latitude - grid_lat) + (longitude - grid_lon) * (longitude - grid_lon)) AS dist_deg
FROM sensor_positions
JOIN grid_cells ON grid_lat BETWEEN latitude - 3 AND latitude + 3
WHERE dist_deg <= 2
