-- uses: covered_cells(features), classed_polygons
SELECT px, py, min(class_id) AS class_id, count(*) AS feature_count, min(class_id) < max(class_id) AS contested
FROM features_covered_cells JOIN classed_polygons USING (shape)
GROUP BY px, py
