SELECT * EXCLUDE (model_version), dense_rank() OVER (ORDER BY tree_index) AS tree_rank,
    row_number() OVER (ORDER BY tree_index, node_id) AS node_rank
FROM forest_nodes
WHERE model_version = 'rf_v1'
