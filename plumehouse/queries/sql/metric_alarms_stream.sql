WITH alarm_rules(metric_name, seconds, statistic, threshold) AS (VALUES
    ('failures', 300, 'sum', 0),
    ('errors', 300, 'sum', 0),
    ('throttles', 300, 'sum', 0),
    ('iterator_age_ms', 300, 'max', 300000),
    ('scanned_bytes', 86400, 'sum', 1073741824)
), placed AS (
    SELECT *, time_bucket(to_seconds(seconds), recorded_at) AS window_start
    FROM metric_points JOIN alarm_rules USING (metric_name)
    WHERE isfinite(value)
)
SELECT
    resource, metric_name, window_start, window_start + to_seconds(seconds) AS window_end, statistic,
    CASE statistic WHEN 'sum' THEN sum(value) ELSE max(value) END AS observed,
    threshold::DOUBLE AS threshold, count(*) AS points
FROM placed
GROUP BY resource, metric_name, window_start, seconds, statistic, threshold
HAVING observed > threshold
