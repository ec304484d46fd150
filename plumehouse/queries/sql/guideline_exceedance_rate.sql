-- uses: refine_readings, pollutants
SELECT
    pollutant_code, safe_threshold,
    count(*) FILTER (r.unit = 'ug/m3') AS readings,
    count(record_id) - readings AS other_unit_readings,
    count(*) FILTER (r.unit = 'ug/m3' AND value > safe_threshold) AS exceedances,
    count(DISTINCT station_id) FILTER (r.unit = 'ug/m3' AND value > safe_threshold) AS stations_exceeding,
    exceedances / nullif(readings, 0) AS exceedance_rate
FROM pollutants LEFT JOIN refine_readings r ON parameter = pollutant_code
GROUP BY 1, 2
