-- uses: decode_all_cycles
SELECT * FROM decode_all_cycles
WHERE replace(cycle_date, '-', '') || cycle_hour = (
    SELECT max(cycle_date || cycle_hour) FROM grid_messages
    WHERE cycle_date IN ('20260403', '20260404', '20260405') AND cycle_hour IN ('00', '06', '12', '18')
)
