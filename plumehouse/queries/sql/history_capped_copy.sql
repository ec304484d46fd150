SELECT * FROM history_rows ORDER BY ALL NULLS LAST LIMIT 3000000
