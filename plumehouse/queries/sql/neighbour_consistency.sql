-- uses: daily_pm25, station_distances
SELECT
    own.station_id, own.day, own.daily_mean, count(*) AS neighbours, median(other.daily_mean) AS neighbour_median,
    neighbours >= 3 AND (own.daily_mean - 3 * neighbour_median > 1e-6 OR neighbour_median - 3 * own.daily_mean > 1e-6)
        AS suspect
FROM daily_pm25 own
JOIN station_distances d ON d.station_id = own.station_id AND d.km <= 25
JOIN daily_pm25 other ON other.station_id = d.other_id AND other.day = own.day
GROUP BY 1, 2, 3
