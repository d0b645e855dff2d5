-- uses: site_distances(surface_nodes)
SELECT gx, gy, count(*) AS site_count, min(km) AS nearest_km,
    sum(site_pm25 / greatest(km, 0.01) ^ 2) / sum(1 / greatest(km, 0.01) ^ 2) AS pm25
FROM surface_nodes_site_distances
WHERE km <= 25
GROUP BY gx, gy
