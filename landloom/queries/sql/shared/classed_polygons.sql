-- uses: polygons
SELECT * FROM polygons WHERE class_id IS NOT NULL
