-- uses: checked_points, mapped_cells
WITH strata AS (
    SELECT class_id AS stratum, sum(hectares) AS h, (SELECT count(*) FROM checked_points WHERE mapped = class_id) AS n
    FROM mapped_cells
    GROUP BY class_id
), shares AS (
    SELECT *, (SELECT count(*) FROM checked_points WHERE mapped = stratum AND labelled = class_id) / n AS p
    FROM classes LEFT JOIN strata ON true
)
SELECT class_id, coalesce(sum(h) FILTER (stratum = class_id), 0) AS mapped_hectares,
    if(min(n) < 2, NULL, coalesce(sum(h * p), 0)) AS estimated_hectares,
    if(min(n) < 2, NULL, sqrt(coalesce(sum(h * h * p * (1 - p) / (n - 1)), 0))) AS standard_error
FROM shares
GROUP BY class_id
