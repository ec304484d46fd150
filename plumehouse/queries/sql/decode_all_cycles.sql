-- uses: classified_messages
SELECT
    message_id, unnest(range(len(vals)))::INTEGER AS point_index, variable,
    round(unnest(vals), 4) AS value, round(unnest(lats), 4) AS latitude, round(unnest(lons), 4) AS longitude,
    strftime(day + to_hours(try_cast(cycle_hour AS INTEGER) + step), '%Y-%m-%dT%H:%M:%SZ') AS forecast_time,
    strftime(day, '%Y-%m-%d') AS cycle_date, cycle_hour
FROM (SELECT *, try_strptime(cycle_date, '%Y%m%d') AS day FROM classified_messages WHERE length(cycle_date) = 8)
WHERE variable IS NOT NULL AND well_formed AND day IS NOT NULL AND cycle_hour IN ('00', '06', '12', '18')
