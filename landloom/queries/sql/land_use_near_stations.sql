-- uses: site_distances(classed_polygons), classes
SELECT s.location, c.class_id, s.pm25, count(d.shape) AS feature_count, coalesce(sum(d.area_m2), 0) AS area_m2
FROM sites s
CROSS JOIN classes c
LEFT JOIN classed_polygons_site_distances d ON d.site = s.location AND d.class_id = c.class_id AND d.km <= 1
GROUP BY ALL
