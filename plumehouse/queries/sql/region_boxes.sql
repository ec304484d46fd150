-- World regions; the first box that strictly contains a position wins.
SELECT * FROM (VALUES
    (1, 'north_america', 25, 72, -130, -60),
    (2, 'europe', 35, 72, -10, 40),
    (3, 'asia', -10, 55, 60, 150),
    (4, 'africa', -40, 15, -20, 55),
    (5, 'south_america', -55, 10, -80, -35),
    (6, 'oceania', -50, -10, 110, 180)
) AS boxes(priority, box, south, north, west, east)
