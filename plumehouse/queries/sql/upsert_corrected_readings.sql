-- uses: typed_readings
WITH winners AS (
    SELECT *, arrived_at >= TIMESTAMP '2026-04-01' AS later
    FROM typed_readings
    WHERE usable AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, parameter, timestamp, later ORDER BY arrived_at DESC, record_id DESC
    ) = 1
)
SELECT
    location, parameter, timestamp,
    coalesce(n.record_id, s.record_id) AS record_id,
    coalesce(n.value, s.value) AS value,
    CASE WHEN n.later THEN n.unit ELSE s.unit END AS unit,
    s.value AS previous_value,
    CASE
        WHEN s.record_id IS NULL THEN 'inserted'
        WHEN n.record_id IS NULL THEN 'untouched'
        WHEN n.value <> s.value OR n.unit IS DISTINCT FROM s.unit THEN 'updated'
        ELSE 'confirmed'
    END AS action
FROM (SELECT * FROM winners WHERE NOT later) s
FULL JOIN (SELECT * FROM winners WHERE later) n USING (location, parameter, timestamp)
