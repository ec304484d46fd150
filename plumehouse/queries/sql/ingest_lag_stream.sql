-- uses: decode_stream_records
WITH lags AS (
    SELECT arrived_at, floor((epoch_us(arrived_at) - epoch_us(timestamp)) / 1000)::BIGINT AS lag_ms
    FROM decode_stream_records
    WHERE timestamp IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, count(*) AS records,
    max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms,
    count(*) FILTER (lag_ms > 300000) AS lagging_records, max(lag_ms) > 300000 AS alarm
FROM lags
GROUP BY ALL
