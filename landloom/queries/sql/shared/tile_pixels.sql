SELECT * EXCLUDE (x, y), x // 256 AS tile_x, y // 256 AS tile_y, x % 256 AS pixel_x, y % 256 AS pixel_y
FROM (
    SELECT cells.*, level::INT AS zoom,
        100.45e0 + (px + 0.5e0) * (10 / 111319.49e0) AS lon, 14.45e0 - (py + 0.5e0) * (10 / 111319.49e0) AS lat,
        floor(256 * 2 ^ level * (lon + 180) / 360)::INT AS x,
        floor(256 * 2 ^ level * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS y
    FROM $input cells, range(14) AS levels (level)
)
