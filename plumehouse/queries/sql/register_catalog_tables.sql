-- uses: refine_weather, curated_fact
SELECT
    'refine_weather' AS table_name,
    'cycle_date=' || coalesce(cycle_date::VARCHAR, 'null') || '/cycle_hour=' || coalesce(cycle_hour::VARCHAR, 'null')
        AS partition_name,
    count(*) AS row_count
FROM refine_weather
GROUP BY ALL
UNION ALL
SELECT 'curated_fact', 'event_date=' || coalesce(event_date, 'null') || '/region=' || region, count(*)
FROM curated_fact
GROUP BY ALL
