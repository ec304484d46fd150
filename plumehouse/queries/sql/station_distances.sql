-- The great-circle distance between any two different stations within a degree of latitude.
-- uses: dim_station
SELECT
    a.station_id, b.station_id AS other_id,
    12742 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
FROM dim_station a
JOIN dim_station b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 AND a.station_id <> b.station_id
