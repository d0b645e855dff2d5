-- uses: classified(feature_image), classes
SELECT px, py, class_id, class_name, color
FROM feature_image_classified JOIN classes ON class_id = classification
WHERE model_version = 'rf_v1'
