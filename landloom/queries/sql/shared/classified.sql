-- Every complete row under every version for which some tree votes, by walking each tree from its root.
WITH RECURSIVE spectra AS MATERIALIZED (
    SELECT row_number() OVER () AS spectrum, *
    FROM $input
    WHERE b2 + b3 + b4 + b8 + b11 + b12 + ndvi + evi + ndwi + ndbi IS NOT NULL
), trees AS (
    SELECT model_version, tree_index, min(node_id) AS node_id, count(*) AS steps_left FROM forest_nodes GROUP BY ALL
), walk AS (
    SELECT spectrum, trees.* FROM spectra, trees
    UNION ALL
    SELECT spectrum, model_version, tree_index,
        if(
            CASE feature
                WHEN 'b2' THEN b2 WHEN 'b3' THEN b3 WHEN 'b4' THEN b4 WHEN 'b8' THEN b8
                WHEN 'b11' THEN b11 WHEN 'b12' THEN b12
                WHEN 'ndvi' THEN ndvi WHEN 'evi' THEN evi WHEN 'ndwi' THEN ndwi WHEN 'ndbi' THEN ndbi
            END <= threshold,
            left_id, right_id
        ),
        steps_left - 1
    FROM walk JOIN forest_nodes USING (model_version, tree_index, node_id) JOIN spectra USING (spectrum)
    WHERE feature IS NOT NULL AND steps_left > 0
), winners AS (
    SELECT spectrum, model_version, class_id AS classification, count(*) AS votes,
        count(*) / sum(count(*)) OVER (PARTITION BY spectrum, model_version) AS vote_share
    FROM walk JOIN forest_nodes USING (model_version, tree_index, node_id)
    WHERE feature IS NULL AND class_id BETWEEN 1 AND 4
    GROUP BY spectrum, model_version, class_id
    QUALIFY row_number() OVER (PARTITION BY spectrum, model_version ORDER BY votes DESC, class_id) = 1
)
SELECT * FROM spectra JOIN winners USING (spectrum)
