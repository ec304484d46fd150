-- Every API page with its pollutant, and its body if that is a JSON object.
SELECT
    *,
    CASE parameter_code WHEN 2 THEN 'pm25' WHEN 1 THEN 'pm10' WHEN 5 THEN 'o3' WHEN 8 THEN 'no2' WHEN 3 THEN 'so2'
        WHEN 6 THEN 'co' END AS parameter,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS document
FROM api_pages
