-- uses: scene_indices
WITH observed AS (
    SELECT px, py, month(acquired) AS seen, count(*) AS n, median(ndvi) AS ndvi
    FROM scene_indices
    WHERE ndvi IS NOT NULL
    GROUP BY px, py, seen
), nearest AS (
    SELECT px, py, m, coalesce(max(n) FILTER (seen = m), 0) AS observation_count,
        max(seen) FILTER (seen <= m) AS m0, arg_max(ndvi, seen) FILTER (seen <= m) AS v0,
        min(seen) FILTER (seen > m) AS m1, arg_min(ndvi, seen) FILTER (seen > m) AS v1
    FROM observed, generate_series(1, 12) AS months (m)
    GROUP BY px, py, m
)
SELECT px, py, m::INT AS "month", observation_count, coalesce(v0 + (v1 - v0) * (m - m0) / (m1 - m0), v0, v1) AS ndvi
FROM nearest
