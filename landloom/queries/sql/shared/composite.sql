-- uses: aoi_observations
SELECT px, py, count(*) AS clear_count, median(COLUMNS('^b\d+$')::DOUBLE) FROM aoi_observations GROUP BY px, py
