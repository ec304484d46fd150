-- uses: weather_wide
SELECT DISTINCT grid_lat, grid_lon FROM weather_wide
