-- uses: curated_fact
WITH counted AS (
    SELECT
        event_date, region,
        count(*) FILTER (arrived_at < TIMESTAMP '2026-04-02') AS rows_before,
        count(*) FILTER (arrived_at >= TIMESTAMP '2026-04-02') AS rows_added,
        count(*) AS rows_after,
        avg(forecast_value) AS mean_forecast_value
    FROM curated_fact JOIN raw_readings USING (record_id)
    GROUP BY ALL
)
SELECT
    event_date, region,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_added = 0 THEN 'untouched' ELSE 'extended' END AS action,
    rows_before, rows_added, rows_after, mean_forecast_value
FROM counted
