-- uses: curated_fact, dim_station, dim_date, pollutants
SELECT
    record_id, station_id, parameter, actual_value, f.unit, forecast_value, event_date, f.region,
    s.name AS station_name, sensor_type, s.region AS station_region, year, quarter, month_name, day_of_week,
    p.name AS pollutant_name, safe_threshold, health_category,
    CASE WHEN f.unit = 'ug/m3' THEN actual_value > safe_threshold END AS exceeds
FROM curated_fact f
LEFT JOIN dim_station s USING (station_id)
LEFT JOIN dim_date ON date_key = event_date
LEFT JOIN pollutants p ON pollutant_code = parameter
