-- The text is rewritten as JSON, provided that it has the right form once vertices are reduced to V and polygons to P.
WITH spelled AS (
    SELECT zone_id, lower(wkt) AS wkt, '[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?' AS number FROM zone_outlines
), reduced AS (
    SELECT zone_id,
        regexp_replace(regexp_replace(wkt, number || '[ \t\r\n]+' || number, 'V', 'g'), '[ \t\r\n]', '', 'g') AS bare,
        regexp_replace(bare, '\(\(V(,V)*\)(,\(V(,V)*\))*\)', 'P', 'g') AS form,
        regexp_replace(
            translate(regexp_replace(wkt, '^\s*(multi)?polygon', ''), '()', '[]'),
            '(' || number || ')\s+(' || number || ')', '{"lon": "\1", "lat": "\2"}', 'g'
        ) AS body
    FROM spelled
    WHERE regexp_matches(wkt, '^\s*(multi)?polygon')
)
SELECT zone_id AS shape,
    if(form = 'polygonP', '[' || body || ']', body)::JSON
        ::STRUCT(lon VARCHAR, lat VARCHAR)[][][]::STRUCT(lon DOUBLE, lat DOUBLE)[][][] AS geometry
FROM reduced
WHERE regexp_full_match(form, 'polygonP|multipolygon\(P(,P)*\)')
