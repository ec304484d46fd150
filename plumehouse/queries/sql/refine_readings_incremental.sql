-- uses: typed_readings
WITH runs AS (
    SELECT
        time_bucket(INTERVAL 6 HOUR, arrived_at, TIMESTAMP '2000-01-01 01:00:00') + INTERVAL 6 HOUR AS run_at,
        count(*) AS arrived,
        count(*) FILTER (delivery > 1) AS repeats,
        count(*) FILTER (delivery = 1 AND NOT usable) AS rejected,
        count(*) FILTER (delivery = 1 AND usable) AS inserted
    FROM typed_readings
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (ORDER BY run_at))::BIGINT AS table_rows FROM runs
