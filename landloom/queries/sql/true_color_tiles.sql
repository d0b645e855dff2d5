-- uses: tile_pixels(true_color_image)
SELECT zoom, tile_x, tile_y, pixel_x, pixel_y, count(*) AS cell_count,
    floor(avg(red) + 0.5)::INT AS red, floor(avg(green) + 0.5)::INT AS green, floor(avg(blue) + 0.5)::INT AS blue
FROM true_color_image_tile_pixels
WHERE red + green + blue IS NOT NULL
GROUP BY zoom, tile_x, tile_y, pixel_x, pixel_y
