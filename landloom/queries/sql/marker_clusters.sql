-- uses: markers
SELECT zoom::INT AS zoom,
    floor(2 ^ zoom * (longitude + 180) / 360)::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS marker_count, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM markers, range(14) AS zooms (zoom)
WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
GROUP BY 1, 2, 3
