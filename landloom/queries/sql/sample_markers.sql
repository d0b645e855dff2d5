-- uses: classes
SELECT dense_rank() OVER (ORDER BY class_id)::INT AS layer_rank, 'Samples: ' || c.class_name AS layer, class_id,
    point_id, lon, lat, color, concat(thai_label, ' (', c.class_name, ') point_id=', point_id) AS tooltip
FROM survey_points JOIN classes c USING (class_id)
WHERE isfinite(lon) AND isfinite(lat)
