-- uses: refine_readings
WITH observed AS (
    SELECT location, timestamp, latitude, longitude, country, city
    FROM refine_readings
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, timestamp ORDER BY record_id) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY timestamp)
        - row_number() OVER (PARTITION BY location, latitude, longitude, country, city ORDER BY timestamp) AS island
    FROM observed
), versions AS (
    SELECT location, island, latitude, longitude, country, city, min(timestamp) AS valid_from, count(*) AS observations
    FROM islands
    GROUP BY ALL
)
SELECT
    location, (row_number() OVER in_order)::INTEGER AS version, valid_from, lead(valid_from) OVER in_order AS valid_to,
    latitude, longitude, country, city, observations
FROM versions
WINDOW in_order AS (PARTITION BY location ORDER BY valid_from)
