-- uses: samples
SELECT class_id, feature, count(*) AS sample_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM samples UNPIVOT (value FOR feature IN (b2, b3, b4, b8, b11, b12, ndvi, evi, ndwi, ndbi))
GROUP BY class_id, feature
