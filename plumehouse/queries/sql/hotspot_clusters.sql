-- uses: refine_readings, station_distances
WITH RECURSIVE hazardous AS (
    SELECT timestamp::DATE AS day, station_id, count(*) AS readings, max(value) AS peak, min(timestamp) AS earliest
    FROM refine_readings
    WHERE timestamp IS NOT NULL AND parameter IN ('pm25', 'pm10') AND value > 150
    GROUP BY ALL
), links AS (
    SELECT h.day, d.station_id, d.other_id FROM station_distances d JOIN hazardous h ON h.station_id = d.other_id WHERE km <= 25
), reach(day, station_id, member) AS (
    SELECT day, station_id, station_id FROM hazardous
    UNION
    SELECT r.day, r.station_id, other_id FROM reach r JOIN links l ON l.station_id = r.member AND l.day = r.day
)
SELECT day, cluster_id, count(*) AS stations, sum(readings)::BIGINT AS readings, max(peak) AS peak_value,
    min(earliest) AS first_timestamp
FROM hazardous JOIN (SELECT day, station_id, min(member) AS cluster_id FROM reach GROUP BY ALL) USING (day, station_id)
GROUP BY ALL
