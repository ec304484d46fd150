-- uses: dim_station, station_distances
WITH RECURSIVE named AS (
    SELECT station_id, name FROM dim_station WHERE name <> 'loc_unknown'
), links AS (
    SELECT station_id, other_id FROM station_distances
    WHERE km <= 0.1 AND station_id IN (SELECT station_id FROM named) AND other_id IN (SELECT station_id FROM named)
    UNION ALL
    SELECT a.station_id, b.station_id FROM named a JOIN named b USING (name)
), reach(station_id, member) AS (
    SELECT station_id, station_id FROM dim_station
    UNION
    SELECT reach.station_id, other_id FROM reach JOIN links ON links.station_id = member
)
SELECT station_id, min(member) AS site_id, count(*) AS site_stations FROM reach GROUP BY ALL
