SELECT area_id AS box, west, south, east, north
FROM study_areas
WHERE isfinite(west) AND isfinite(south) AND isfinite(east) AND isfinite(north) AND west <= east AND south <= north
