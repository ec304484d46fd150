-- uses: hourly_means, pollutants
SELECT
    h.station_id, h.parameter, h.hour_start, count(*) AS hours_present,
    CASE WHEN count(*) >= 18 THEN avg(b.mean_value) END AS mean_24h,
    round(mean_24h, 6) > min(safe_threshold) AS exceeds
FROM hourly_means h
JOIN pollutants ON pollutant_code = h.parameter
JOIN hourly_means b ON b.station_id = h.station_id AND b.parameter = h.parameter
    AND b.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
GROUP BY 1, 2, 3
