-- Every record of the stream once, with its text, and its document if the text is one JSON object.
WITH texts AS (
    SELECT DISTINCT
        *,
        CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN try(decode(from_base64(data))) END AS text
    FROM stream_records
)
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END::JSON AS document FROM texts
