-- uses: classified(feature_image), classes
WITH compared AS (
    SELECT a.classification AS was, b.classification AS becomes
    FROM feature_image_classified a JOIN feature_image_classified b USING (px, py)
    WHERE a.model_version = 'rf_v1' AND b.model_version = 'rf_v2'
)
SELECT a.class_id AS old_class_id, b.class_id AS new_class_id,
    count(*) FILTER (was = a.class_id AND becomes = b.class_id) AS cell_count,
    cell_count / nullif(count(was), 0) AS share
FROM classes a CROSS JOIN classes b LEFT JOIN compared ON true
GROUP BY a.class_id, b.class_id
