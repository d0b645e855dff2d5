-- uses: classified(indexed(scaled(half_years)))
SELECT px, py, a.classification AS from_class_id, b.classification AS to_class_id,
    a.ndvi AS ndvi_before, b.ndvi AS ndvi_after
FROM half_years_scaled_indexed_classified a
JOIN half_years_scaled_indexed_classified b USING (px, py, model_version)
WHERE model_version = 'rf_v1' AND NOT a.is_second AND b.is_second AND a.classification <> b.classification
