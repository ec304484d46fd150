-- uses: archived_readings, hazard_alerts_stream
WITH refined AS (
    SELECT
        sequence_number, texts[1] AS location, texts[2] AS parameter,
        first_value(sequence_number) OVER repeats AS first_sequence_number,
        first_value(
            CASE WHEN isfinite(numbers[1]) AND isfinite(numbers[2]) AND isfinite(numbers[3])
                THEN numbers[1] * CASE WHEN texts[2] = 'pm25' AND texts[3] = 'ppm' THEN 1000 ELSE 1 END END
        ) OVER repeats AS refined_value
    FROM archived_readings
    WINDOW repeats AS (PARTITION BY texts[1], texts[2], texts[4] ORDER BY arrived_at, sequence_number)
)
SELECT
    sequence_number, r.location, r.parameter, first_sequence_number, a.value AS alert_value, refined_value,
    CASE
        WHEN a.value IS NULL THEN 'missed'
        WHEN sequence_number <> first_sequence_number THEN 'repeat'
        WHEN refined_value IS NULL THEN 'dropped'
        ELSE 'confirmed'
    END AS outcome
FROM refined r LEFT JOIN hazard_alerts_stream a USING (sequence_number)
WHERE a.value IS NOT NULL
    OR sequence_number = first_sequence_number AND r.parameter IN ('pm25', 'pm10') AND refined_value > 150
