WITH judged AS (
    SELECT coalesce(osm_id, osm_way_id) AS feature_id, flatten(geometry) AS rings, flatten(rings) AS vertices,
        [v.lon FOR v IN vertices] AS lons, [v.lat FOR v IN vertices] AS lats,
        CASE WHEN coalesce(len(geometry), 0) = 0
                  OR list_min([coalesce(len(p), 0) FOR p IN geometry] || [coalesce(len(r), 0) FOR r IN rings]) = 0
                  OR list_count(lons || lats) < 2 * len(vertices) THEN 'incomplete'
             WHEN NOT list_bool_and([abs(v.lon) <= 180 AND abs(v.lat) <= 90 FOR v IN vertices]) THEN 'out_of_range'
             WHEN list_min([len(r) FOR r IN rings]) < 4 THEN 'short_ring'
             WHEN list_bool_or([r[1] != r[-1] FOR r IN rings]) THEN 'open_ring' END AS fault
    FROM map_features
    WHERE feature_type = 'multipolygons'
)
SELECT feature_id, fault,
    if(fault IS NULL, list_min(lons), NULL) AS west, if(fault IS NULL, list_min(lats), NULL) AS south,
    if(fault IS NULL, list_max(lons), NULL) AS east, if(fault IS NULL, list_max(lats), NULL) AS north
FROM judged
