-- uses: classed_polygons
SELECT shape AS box, lon AS west, lat AS south, lon AS east, lat AS north FROM classed_polygons
