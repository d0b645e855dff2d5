-- uses: classified(samples), classes
SELECT a.class_id AS actual_id, p.class_id AS predicted_id, a.class_name AS actual_name,
    p.class_name AS predicted_name, count(s.point_id) AS n
FROM classes a
CROSS JOIN classes p
LEFT JOIN samples_classified s
    ON s.class_id = a.class_id AND s.classification = p.class_id AND split = 'test' AND model_version = 'rf_v1'
GROUP BY ALL
