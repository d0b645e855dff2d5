-- uses: well_formed(zones)
SELECT zone_id, shape IS NOT NULL AS is_valid, len(geometry) AS polygon_count, len(flatten(geometry)) AS ring_count,
    vertex_count, west, south, east, north
FROM zone_outlines LEFT JOIN zones_well_formed ON shape = zone_id
