-- uses: classified(indexed(scaled(aoi_observations)))
SELECT scene_id, classification AS class_id, acquired, count(*) AS pixel_count,
    count(*) / sum(count(*)) OVER (PARTITION BY scene_id) AS share
FROM aoi_observations_scaled_indexed_classified
WHERE model_version = 'rf_v1'
GROUP BY scene_id, classification, acquired
