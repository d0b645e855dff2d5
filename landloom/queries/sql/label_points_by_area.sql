-- uses: meetings(areas)
SELECT box AS area_id, class_id,
    row_number() OVER (PARTITION BY box, class_id ORDER BY md5(feature_id || '_42'), lon, lat)::INT AS sample_rank,
    feature_id AS point_id, lon, lat
FROM areas_meetings
WHERE class_id IS NOT NULL AND feature_id IS NOT NULL
QUALIFY sample_rank <= 200
