-- uses: meetings(aoi)
SELECT feature_id, vertex_count, wholly_inside FROM aoi_meetings
