-- uses: site_distances(classed_polygons)
SELECT p.feature_id, p.class_id, d.site AS location, d.km AS distance_km, d.site_pm25 AS pm25
FROM classed_polygons p
LEFT JOIN classed_polygons_site_distances d ON d.shape = p.shape AND d.km <= 25
QUALIFY row_number() OVER (PARTITION BY p.shape ORDER BY d.km, d.site) = 1
