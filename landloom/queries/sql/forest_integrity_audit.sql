-- uses: classified(samples)
WITH checked AS (
    SELECT n.model_version, n.tree_index,
        n.feature IS NOT NULL AND (l.node_id IS NULL OR r.node_id IS NULL) AS dangling,
        n.feature IS NOT NULL AND (
            n.threshold IS NULL OR isnan(n.threshold)
            OR NOT regexp_full_match(n.feature, 'b2|b3|b4|b8|b11|b12|ndvi|evi|ndwi|ndbi')
        ) AS untestable,
        n.feature IS NULL AND coalesce(n.class_id, 0) NOT BETWEEN 1 AND 4 AS classless
    FROM forest_nodes n
    LEFT JOIN forest_nodes l
        ON l.model_version = n.model_version AND l.tree_index = n.tree_index AND l.node_id = n.left_id
    LEFT JOIN forest_nodes r
        ON r.model_version = n.model_version AND r.tree_index = n.tree_index AND r.node_id = n.right_id
), damage AS (
    SELECT model_version, count(DISTINCT tree_index) AS tree_count, count(*) AS node_count,
        count(*) FILTER (dangling) AS dangling_splits, count(*) FILTER (untestable) AS untestable_splits,
        count(*) FILTER (classless) AS classless_leaves,
        count(DISTINCT tree_index) FILTER (dangling OR untestable OR classless) AS faulty_trees
    FROM checked
    GROUP BY model_version
), turnouts AS (
    SELECT model_version, sum(votes_cast)::BIGINT AS all_votes, count(*) FILTER (votes_cast = tree_count) AS full_houses
    FROM (SELECT model_version, round(votes / vote_share)::BIGINT AS votes_cast FROM samples_classified)
    JOIN damage USING (model_version)
    GROUP BY model_version
)
SELECT damage.*, sample_count - coalesce(full_houses, 0) AS samples_short_of_votes,
    sample_count * tree_count - coalesce(all_votes, 0) AS lost_votes
FROM damage LEFT JOIN turnouts USING (model_version), (SELECT count(*) AS sample_count FROM samples)
