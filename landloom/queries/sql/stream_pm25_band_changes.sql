-- uses: banded(valid_pm25)
SELECT *, lag(label) OVER (PARTITION BY country, location ORDER BY changed_at) AS previous_label
FROM (
    SELECT country, location, "timestamp" AS changed_at, min(pm25) AS pm25, arg_min(label, pm25) AS label
    FROM valid_pm25_banded
    GROUP BY country, location, "timestamp"
)
QUALIFY label IS DISTINCT FROM previous_label
