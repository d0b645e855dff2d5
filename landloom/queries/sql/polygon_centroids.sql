-- uses: polygons
SELECT feature_id, lon, lat, area_m2 FROM polygons
