-- uses: tile_pixels(land_use_map)
SELECT zoom, tile_x, tile_y, pixel_x, pixel_y, (sum(count(*)) OVER pixel)::BIGINT AS cell_count, class_id, color
FROM land_use_map_tile_pixels
GROUP BY zoom, tile_x, tile_y, pixel_x, pixel_y, class_id, color
WINDOW pixel AS (PARTITION BY zoom, tile_x, tile_y, pixel_x, pixel_y)
QUALIFY row_number() OVER (pixel ORDER BY count(*) DESC, class_id) = 1
