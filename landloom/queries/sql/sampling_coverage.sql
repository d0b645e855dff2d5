-- uses: points, feature_image
SELECT class_id, count(*) AS loaded, count(i.px) AS sampled,
    count(b2 + b3 + b4 + b8 + b11 + b12 + ndvi + evi + ndwi + ndbi) AS written, sampled - written AS dropped,
    count(i.px) - count(COLUMNS('^(b\d+|ndvi|evi|ndwi|ndbi)$')) AS "null_\1"
FROM points p
LEFT JOIN feature_image i ON p.px = i.px AND p.py = i.py AND point_id IS NOT NULL
GROUP BY class_id
