-- uses: hourly_means
SELECT
    h.station_id, h.parameter, h.hour_start, h.mean_value,
    count(*) AS baseline_hours, avg(b.mean_value) AS baseline_mean, stddev_samp(b.mean_value) AS baseline_sd,
    (h.mean_value - baseline_mean) / baseline_sd AS z_score
FROM hourly_means h
JOIN hourly_means b ON b.station_id = h.station_id AND b.parameter = h.parameter
    AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY 1, 2, 3, 4
HAVING baseline_hours >= 12 AND baseline_sd > 0.001 AND round(z_score, 6) > 3
