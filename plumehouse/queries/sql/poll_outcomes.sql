-- uses: opened_pages
SELECT
    fetched_at::DATE AS fetch_date, parameter_code, http_status,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN parameter IS NULL THEN 'unknown_parameter'
        WHEN document IS NULL THEN 'unreadable'
        ELSE 'read'
    END AS outcome,
    count(*) AS pages,
    coalesce(sum(json_array_length(document, '$.results')) FILTER (http_status = 200 AND parameter IS NOT NULL), 0)::BIGINT
        AS results
FROM opened_pages
GROUP BY ALL
