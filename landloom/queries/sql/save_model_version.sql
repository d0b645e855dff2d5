WITH saved AS (
    SELECT * REPLACE (if(model_version = '01', '001', 'rf_v1') AS model_version)
    FROM forest_nodes
    WHERE model_version IN ('rf_v2', '01')
)
SELECT * FROM forest_nodes ANTI JOIN saved USING (model_version)
UNION ALL
SELECT * FROM saved
