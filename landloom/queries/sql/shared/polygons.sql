-- uses: sides(features)
WITH triangles AS (
    SELECT *, ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS area FROM features_sides
), rings AS (
    SELECT shape, if(ring = 1, 1, -1) * abs(sum(area)) AS weight,
        x0 + sum(area * ((x1 - x0) + (x2 - x0)) / 3) / nullif(sum(area), 0) AS lon,
        y0 + sum(area * ((y1 - y0) + (y2 - y0)) / 3) / nullif(sum(area), 0) AS lat,
        count(*) AS corners, sum(x1) AS corner_lons, sum(y1) AS corner_lats
    FROM triangles
    GROUP BY shape, part, ring, x0, y0
), centres AS (
    SELECT shape, if(sum(weight) > 1e-16, sum(weight), 0) AS area,
        if(area > 0, sum(weight * rings.lon) / area, sum(corner_lons) / sum(corners)) AS lon,
        if(area > 0, sum(weight * rings.lat) / area, sum(corner_lats) / sum(corners)) AS lat
    FROM rings
    GROUP BY shape
)
SELECT shape, feature_id, class_id, vertex_count, west, south, east, north, lon, lat,
    area * 111319.49e0 ^ 2 * cos(radians(lat)) AS area_m2
FROM features_well_formed JOIN centres USING (shape)
