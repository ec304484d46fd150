-- uses: curated_fact
WITH scoped AS (
    SELECT 'station' AS scope, station_id AS scope_id, * FROM curated_fact
    UNION ALL
    SELECT 'region', region, * FROM curated_fact
), daily AS (
    SELECT scope, scope_id, parameter, event_date, count(*) AS readings, avg(actual_value) AS mean_value,
        max(actual_value) AS max_value
    FROM scoped
    WHERE event_date IS NOT NULL AND unit = 'ug/m3'
    GROUP BY ALL
)
SELECT d.*, p.mean_value AS previous_day_mean
FROM daily d
LEFT JOIN daily p ON p.scope = d.scope AND p.scope_id = d.scope_id AND p.parameter = d.parameter
    AND p.event_date::DATE = d.event_date::DATE - 1
