-- uses: grid_cells, weather_values
WITH pairs AS (
    SELECT
        a.grid_lat AS lat, a.grid_lon AS lon, b.grid_lat, b.grid_lon,
        sqrt((lat - b.grid_lat) * (lat - b.grid_lat) + (lon - b.grid_lon) * (lon - b.grid_lon)) AS apart,
        12742 * asin(least(1, sqrt(sin(radians(b.grid_lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(b.grid_lat)) * sin(radians(b.grid_lon - lon) / 2) ^ 2))) AS km
    FROM grid_cells a JOIN grid_cells b ON b.grid_lat BETWEEN a.grid_lat - 3 AND a.grid_lat + 3
), neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY apart, grid_lat, grid_lon) AS place
    FROM pairs
    WHERE apart > 0 AND apart <= 2
    QUALIFY place <= 4
), estimates AS (
    SELECT
        own.variable, own.value AS truth,
        min(other.value) FILTER (place = 1) AS by_nearest,
        sum(other.value / km ^ 2) / sum(1 / km ^ 2) AS by_weight
    FROM weather_values own
    JOIN neighbours n ON n.lat = own.grid_lat AND n.lon = own.grid_lon
    JOIN weather_values other ON other.grid_lat = n.grid_lat AND other.grid_lon = n.grid_lon
        AND other.variable = own.variable AND other.forecast_time = own.forecast_time
        AND other.cycle_date = own.cycle_date AND other.cycle_hour = own.cycle_hour
    WHERE own.value IS NOT NULL AND other.value IS NOT NULL
    GROUP BY own.variable, own.value, n.lat, n.lon, own.forecast_time, own.cycle_date, own.cycle_hour
)
SELECT
    variable, count(*) AS cases,
    sqrt(avg((by_nearest - truth) ^ 2)) AS rmse_nearest, sqrt(avg((by_weight - truth) ^ 2)) AS rmse_weighted
FROM estimates
WHERE by_nearest IS NOT NULL
GROUP BY ALL
