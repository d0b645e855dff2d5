-- uses: runs, model_scorecard, confusion_matrix
SELECT * FROM runs
UNION ALL
SELECT model_version, TIMESTAMP '2024-02-01 00:00:00',
    (SELECT count(*) FROM samples WHERE split = 'train'), (SELECT count(*) FROM samples WHERE split = 'test'),
    overall_accuracy, kappa,
    '{"class_order": ["water", "urban", "agri", "tree"], "matrix": ' || (
        SELECT list(line ORDER BY actual_id)::VARCHAR
        FROM (SELECT actual_id, list(n ORDER BY predicted_id) AS line FROM confusion_matrix GROUP BY actual_id)
    ) || '}',
    NULL
FROM model_scorecard
WHERE model_version = 'rf_v1'
