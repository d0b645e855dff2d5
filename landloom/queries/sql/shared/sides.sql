-- uses: well_formed($input)
WITH parts AS (
    SELECT shape, generate_subscripts(geometry, 1) AS part, unnest(geometry) AS rings FROM $input_well_formed
), rings AS (
    SELECT shape, part, generate_subscripts(rings, 1) AS ring, unnest(rings) AS vertices FROM parts
), ends AS (
    SELECT shape, part, ring, vertices[1] AS o, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b FROM rings
)
SELECT shape, part, ring, o.lon AS x0, o.lat AS y0, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2 FROM ends
