-- uses: meetings(aoi), classes
SELECT feature_id AS point_id, lon, lat, class_id, class_name
FROM aoi_meetings JOIN classes USING (class_id)
WHERE feature_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY md5(feature_id || '_42'), lon, lat) <= 200
