-- uses: banded(pm25_readings)
SELECT country, b.band_rank, b.color, b.label, count(*) FILTER (r.band_rank = b.band_rank) AS reading_count,
    reading_count / count(*) AS share
FROM pm25_readings_banded r, pm25_bands b
GROUP BY country, b.band_rank, b.color, b.label
