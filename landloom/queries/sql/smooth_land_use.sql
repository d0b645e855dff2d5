-- uses: land_use_map
SELECT px, py, class_id, sum(votes)::INT AS neighbor_count,
    first(candidate ORDER BY votes DESC, candidate = class_id DESC, candidate) AS smoothed_class_id
FROM (
    SELECT c.px, c.py, c.class_id, n.class_id AS candidate, count(*) AS votes
    FROM land_use_map c, range(-1, 2) AS across (dx), range(-1, 2) AS down (dy), land_use_map n
    WHERE n.px = c.px + dx AND n.py = c.py + dy
    GROUP BY ALL
)
GROUP BY px, py, class_id
