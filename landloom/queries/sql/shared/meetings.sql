-- uses: polygons
-- A side meets a box if something is left of it after clipping to the box's longitudes and latitudes.
WITH near AS (
    SELECT b.*, p.shape,
        p.west >= b.west AND p.east <= b.east AND p.south >= b.south AND p.north <= b.north AS wholly_inside
    FROM $input b
    JOIN polygons p ON p.west <= b.east AND p.east >= b.west AND p.south <= b.north AND p.north >= b.south
), clipped AS (
    SELECT *,
        (west - x1) / nullif(x2 - x1, 0) AS at_west, (east - x1) / nullif(x2 - x1, 0) AS at_east,
        (south - y1) / nullif(y2 - y1, 0) AS at_south, (north - y1) / nullif(y2 - y1, 0) AS at_north
    FROM near JOIN features_sides USING (shape)
), hits AS (
    SELECT DISTINCT box, shape, wholly_inside
    FROM clipped
    GROUP BY box, shape, wholly_inside, part
    HAVING bool_or(
        (x1 <> x2 OR x1 BETWEEN west AND east) AND (y1 <> y2 OR y1 BETWEEN south AND north)
        AND greatest(0, least(at_west, at_east), least(at_south, at_north))
            <= least(1, greatest(at_west, at_east), greatest(at_south, at_north))
    ) OR count(*) FILTER ((y1 > south) <> (y2 > south) AND west < x1 + at_south * (x2 - x1)) % 2 = 1
)
SELECT * FROM hits JOIN polygons USING (shape)
