-- uses: classified(samples)
SELECT s.point_id, s.class_id, classification, votes, vote_share
FROM samples s
LEFT JOIN (
    SELECT DISTINCT b2, b3, b4, b8, b11, b12, classification, votes, vote_share
    FROM samples_classified
    WHERE model_version = 'rf_v1'
) USING (b2, b3, b4, b8, b11, b12)
