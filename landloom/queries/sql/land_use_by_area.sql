-- uses: areas, mapped_cells
SELECT box AS area_id, class_id, count(*) AS cell_count, sum(hectares) AS hectares,
    count(*) / sum(count(*)) OVER (PARTITION BY box) AS share
FROM areas JOIN mapped_cells ON lon BETWEEN west AND east AND lat BETWEEN south AND north
GROUP BY box, class_id
