-- uses: points, feature_image
SELECT point_id, class_id, class_name, b2, b3, b4, b8, b11, b12, ndvi, evi, ndwi, ndbi
FROM points JOIN feature_image USING (px, py)
WHERE point_id IS NOT NULL AND b2 + b3 + b4 + b8 + b11 + b12 + ndvi + evi + ndwi + ndbi IS NOT NULL
