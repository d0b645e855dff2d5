-- uses: classified(feature_image)
SELECT px, py, classification AS class_id, votes, vote_share FROM feature_image_classified WHERE model_version = 'rf_v1'
