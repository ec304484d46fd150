-- uses: classified_messages
SELECT
    cycle_date, cycle_hour, short_name, level_type, level, variable,
    count(*) AS messages,
    count(variable) FILTER (well_formed) AS decoded,
    count(*) - count(variable) AS skipped,
    count(variable) FILTER (NOT well_formed) AS malformed,
    coalesce(sum(len(vals)) FILTER (variable IS NOT NULL AND well_formed), 0)::BIGINT AS points,
    coalesce(sum(len(vals) - list_count(vals)) FILTER (variable IS NOT NULL AND well_formed), 0)::BIGINT AS null_points
FROM classified_messages
GROUP BY ALL
