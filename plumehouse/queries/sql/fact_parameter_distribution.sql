-- uses: curated_fact
SELECT
    parameter, count(*) AS readings, count(DISTINCT station_id) AS stations,
    count(*) / (SELECT count(*) FROM curated_fact) AS share
FROM curated_fact
GROUP BY parameter
