-- uses: dedupe_stream
SELECT
    location, parameter, date_trunc('hour', timestamp) AS hour_start,
    count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value
FROM dedupe_stream
WHERE unit = 'ug/m3' AND value >= 0
GROUP BY ALL
