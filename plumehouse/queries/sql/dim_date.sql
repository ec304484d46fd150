-- uses: refine_readings
WITH span AS (
    SELECT coalesce(min(timestamp)::DATE, DATE '2020-01-01') AS first_day,
        coalesce(max(timestamp)::DATE, DATE '2026-04-06') + 1 AS last_day
    FROM refine_readings
), days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date FROM span
)
SELECT
    strftime(full_date, '%Y-%m-%d') AS date_key, full_date,
    year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day,
    dayname(full_date) AS day_of_week, monthname(full_date) AS month_name, quarter(full_date)::INTEGER AS quarter
FROM days
