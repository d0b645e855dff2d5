-- uses: points, land_use_map
SELECT p.class_id AS labelled, m.class_id AS mapped
FROM points p JOIN land_use_map m USING (px, py)
WHERE p.class_id BETWEEN 1 AND 4
