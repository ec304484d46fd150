-- uses: dedupe_stream
WITH usable AS (SELECT * FROM dedupe_stream WHERE unit = 'ug/m3' AND value > 0)
SELECT
    location, timestamp, fine.value AS pm25, coarse.value AS pm10, pm25 / pm10 AS fine_share,
    CASE WHEN NOT (pm25 > 150 OR pm10 > 150) THEN 'none' WHEN fine_share >= 0.5 THEN 'smoke' ELSE 'dust' END AS kind
FROM usable fine JOIN usable coarse USING (location, timestamp)
WHERE fine.parameter = 'pm25' AND coarse.parameter = 'pm10'
