-- uses: pm25_bands
SELECT * EXCLUDE (upper_bound)
FROM (
    SELECT *, (SELECT min(band_rank) FROM pm25_bands WHERE pm25 <= upper_bound OR band_rank = 7) AS band_rank
    FROM $input
)
JOIN pm25_bands USING (band_rank)
