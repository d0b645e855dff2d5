-- uses: meetings(areas)
SELECT box AS area_id, class_id, count(*) AS feature_count, count(*) FILTER (wholly_inside) AS inside_count
FROM areas_meetings
WHERE class_id IS NOT NULL
GROUP BY box, class_id
