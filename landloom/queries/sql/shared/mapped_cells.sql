-- uses: land_use_map
SELECT px, py, class_id,
    100.45e0 + (px + 0.5e0) * (10 / 111319.49e0) AS lon, 14.45e0 - (py + 0.5e0) * (10 / 111319.49e0) AS lat,
    0.01 * cos(radians(lat)) AS hectares
FROM land_use_map
