-- The monitored pollutants with their guideline thresholds.
SELECT pollutant_code, name, 'ug/m3' AS unit, threshold::DOUBLE AS safe_threshold, health_category
FROM (VALUES
    ('pm25', 'PM2.5', 15, 'Fine Particulates'),
    ('pm10', 'PM10', 45, 'Coarse Particulates'),
    ('o3', 'Ozone', 100, 'Ground-Level Ozone'),
    ('no2', 'Nitrogen Dioxide', 40, 'Nitrogen Oxides'),
    ('so2', 'Sulfur Dioxide', 20, 'Sulfur Oxides'),
    ('co', 'Carbon Monoxide', 4000, 'Carbon Monoxide')
) AS listed(pollutant_code, name, threshold, health_category)
