-- Every forecast message with the variable that it maps to, and whether it can be flattened.
SELECT *, coalesce(step IS NOT NULL AND len(lats) = len(vals) AND len(lons) = len(vals), false) AS well_formed
FROM grid_messages
LEFT JOIN (VALUES
    ('2t', 'heightAboveGround', 2, 'temp_2m'),
    ('2d', 'heightAboveGround', 2, 'dewpoint_2m'),
    ('10u', 'heightAboveGround', 10, 'wind_u_10m'),
    ('10v', 'heightAboveGround', 10, 'wind_v_10m'),
    ('msl', 'meanSea', 0, 'pressure_msl'),
    ('tp', 'surface', 0, 'precip_total'),
    ('sst', 'surface', 0, 'sst'),
    ('sp', 'surface', 0, 'pressure_surface')
) AS fields(short_name, level_type, level, variable) USING (short_name, level_type, level)
