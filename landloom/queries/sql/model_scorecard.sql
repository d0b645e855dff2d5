-- uses: classified(samples)
WITH tested AS (
    SELECT * FROM samples_classified WHERE split = 'test'
), by_chance AS (
    SELECT model_version, sum(actual * predicted) AS pairs
    FROM (SELECT model_version, class_id, count(*) AS actual FROM tested GROUP BY ALL)
    JOIN (SELECT model_version, classification AS class_id, count(*) AS predicted FROM tested GROUP BY ALL)
        USING (model_version, class_id)
    GROUP BY model_version
), counted AS (
    SELECT model_version, tree_count, count(classification) AS test_count,
        count(*) FILTER (classification = class_id) AS correct_count,
        correct_count / nullif(test_count, 0) AS overall_accuracy,
        coalesce(min(pairs), 0) / nullif(test_count, 0) ^ 2 AS chance
    FROM (SELECT model_version, count(DISTINCT tree_index) AS tree_count FROM forest_nodes GROUP BY model_version)
    LEFT JOIN tested USING (model_version)
    LEFT JOIN by_chance USING (model_version)
    GROUP BY model_version, tree_count
)
SELECT * EXCLUDE (chance), (overall_accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    row_number() OVER (ORDER BY overall_accuracy DESC NULLS LAST, model_version)::INT AS accuracy_rank
FROM counted
