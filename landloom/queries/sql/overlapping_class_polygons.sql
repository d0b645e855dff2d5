-- uses: meetings(centroids)
SELECT DISTINCT p.feature_id, p.class_id, o.feature_id AS other_feature_id, o.class_id AS other_class_id
FROM classed_polygons p
JOIN centroids_meetings o ON o.box = p.shape
WHERE p.class_id <> o.class_id AND p.feature_id IS NOT NULL AND o.feature_id IS NOT NULL
