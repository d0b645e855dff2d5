-- A value's band is the first whose bound it does not exceed, or else the last.
SELECT band_rank, upper_bound::DOUBLE AS upper_bound, color, label
FROM (VALUES
    (1, '12.0', 'green', 'Good'),
    (2, '35.4', 'yellow', 'Moderate'),
    (3, '55.4', 'orange', 'Unhealthy (sensitive groups)'),
    (4, '150.4', 'red', 'Unhealthy'),
    (5, '250.4', 'purple', 'Very Unhealthy'),
    (6, 'infinity', 'darkred', 'Hazardous'),
    (7, NULL, 'gray', 'Unknown')
) AS bands (band_rank, upper_bound, color, label)
