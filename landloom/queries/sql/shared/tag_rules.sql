-- The tag values that put a polygon in each class; NULL accepts any value. The lowest matching class wins.
SELECT *
FROM (VALUES
    (1, 'natural_tag', ['water']),
    (1, 'waterway_tag', NULL),
    (1, 'landuse_tag', ['reservoir']),
    (2, 'building_tag', NULL),
    (2, 'landuse_tag', ['residential', 'commercial', 'industrial']),
    (3, 'landuse_tag', ['farmland', 'meadow', 'orchard', 'vineyard']),
    (4, 'landuse_tag', ['forest']),
    (4, 'natural_tag', ['wood'])
) AS rules (class_id, tag, accepted)
