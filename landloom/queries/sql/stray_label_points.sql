-- uses: meetings(aoi), meetings(centroids)
SELECT feature_id AS point_id, class_id, lon, lat,
    shape NOT IN (SELECT shape FROM centroids_meetings WHERE box = shape) AS outside_polygon,
    NOT (lon BETWEEN 100.45 AND 100.65 AND lat BETWEEN 14.25 AND 14.45) AS outside_aoi
FROM aoi_meetings
WHERE feature_id IS NOT NULL AND class_id IS NOT NULL AND area_m2 > 0 AND (outside_polygon OR outside_aoi)
