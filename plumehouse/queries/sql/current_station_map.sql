-- uses: refine_readings, dim_station
WITH latest AS (
    SELECT station_id, value AS pm25, timestamp AS measured_at
    FROM refine_readings
    WHERE timestamp IS NOT NULL AND parameter = 'pm25' AND unit = 'ug/m3' AND value BETWEEN 0 AND 1000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC, record_id DESC) = 1
)
SELECT
    station_id, latitude, longitude, region, pm25, measured_at,
    CASE WHEN pm25 > 55 THEN 'red' WHEN pm25 >= 35 THEN 'orange' WHEN pm25 >= 12 THEN 'yellow' WHEN pm25 < 12 THEN 'green' END
        AS colour
FROM dim_station LEFT JOIN latest USING (station_id)
