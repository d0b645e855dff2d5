-- uses: points, scene_indices
SELECT point_id, class_id, scene_id, acquired, ndvi, evi, ndwi, ndbi
FROM points JOIN scene_indices USING (px, py)
WHERE point_id IS NOT NULL
