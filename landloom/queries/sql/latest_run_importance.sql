-- uses: runs
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY model_version) AS run_count,
        try_cast(variable_importance_json AS JSON) AS logged
    FROM runs
    QUALIFY row_number() OVER (
        PARTITION BY model_version
        ORDER BY trained_at DESC, overall_accuracy DESC NULLS LAST, variable_importance_json NULLS LAST
    ) = 1
), members AS (
    SELECT model_version, m.key AS feature, try_cast(m.value AS DOUBLE) AS importance, m.id AS place
    FROM newest, json_each(logged) m
    WHERE json_type(logged) = 'OBJECT'
    QUALIFY bool_and(m.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')) OVER (PARTITION BY model_version)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, feature)::INT AS importance_rank
    FROM (SELECT model_version, feature, arg_max(importance, place) AS importance FROM members GROUP BY ALL)
)
SELECT model_version, feature, importance, importance_rank, trained_at, overall_accuracy, run_count
FROM newest LEFT JOIN ranked USING (model_version)
