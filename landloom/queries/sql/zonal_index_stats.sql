-- uses: covered_cells(zones), feature_image
SELECT shape AS zone_id, count(ndvi) AS cell_count, avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi,
    max(ndvi) AS max_ndvi, avg(evi) AS mean_evi, avg(ndwi) AS mean_ndwi, avg(ndbi) AS mean_ndbi
FROM zones_well_formed
LEFT JOIN (
    SELECT *
    FROM zones_covered_cells JOIN feature_image USING (px, py)
    WHERE b2 + b3 + b4 + b8 + b11 + b12 + ndvi + evi + ndwi + ndbi IS NOT NULL
) USING (shape)
GROUP BY shape
