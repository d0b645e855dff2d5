-- uses: covered_cells(features), classed_polygons, land_use_map
WITH object_cells AS (
    SELECT DISTINCT feature_id, p.class_id AS tag_class_id, px, py, m.class_id
    FROM features_covered_cells JOIN land_use_map m USING (px, py) JOIN classed_polygons p USING (shape)
    WHERE feature_id IS NOT NULL
)
SELECT feature_id, tag_class_id, first(class_id ORDER BY n DESC, class_id) AS map_class_id,
    sum(n)::BIGINT AS cell_count, max(n) AS map_cell_count,
    coalesce(max(n) FILTER (class_id = tag_class_id), 0) AS tag_cell_count
FROM (SELECT feature_id, tag_class_id, class_id, count(*) AS n FROM object_cells GROUP BY ALL)
GROUP BY feature_id, tag_class_id
HAVING map_cell_count > tag_cell_count
