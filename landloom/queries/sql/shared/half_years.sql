-- uses: aoi_observations
SELECT px, py, acquired >= DATE '2023-07-01' AS is_second, median(COLUMNS('^b\d+$')::DOUBLE)
FROM aoi_observations
GROUP BY px, py, is_second
