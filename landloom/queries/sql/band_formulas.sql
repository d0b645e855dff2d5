-- uses: feature_image
SELECT px, py, 'evi' AS formula, evi AS value FROM feature_image
UNION ALL
SELECT px, py, 'savi', CASE WHEN abs(b8 + b4 + 0.5) > 1e-9 THEN 1.5 * (b8 - b4) / (b8 + b4 + 0.5) END FROM feature_image
UNION ALL
SELECT px, py, 'mndwi', CASE WHEN abs(b3 + b11) > 1e-9 THEN (b3 - b11) / (b3 + b11) END FROM feature_image
