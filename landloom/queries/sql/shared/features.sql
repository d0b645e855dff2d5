-- uses: tag_rules
WITH tagged AS MATERIALIZED (
    SELECT row_number() OVER () AS shape, coalesce(osm_id, osm_way_id) AS feature_id, geometry,
        [t FOR t IN all_tags IF t.key = 'natural'][1].value AS natural_tag,
        [t FOR t IN all_tags IF t.key = 'waterway'][1].value AS waterway_tag,
        [t FOR t IN all_tags IF t.key = 'landuse'][1].value AS landuse_tag,
        [t FOR t IN all_tags IF t.key = 'building'][1].value AS building_tag
    FROM map_features
    WHERE feature_type = 'multipolygons'
), matched AS (
    SELECT shape, min(class_id)::BIGINT AS class_id
    FROM (SELECT * FROM tagged UNPIVOT (value FOR tag IN (natural_tag, waterway_tag, landuse_tag, building_tag)))
    JOIN tag_rules USING (tag)
    WHERE accepted IS NULL OR list_contains(accepted, value)
    GROUP BY shape
)
SELECT * FROM tagged LEFT JOIN matched USING (shape)
