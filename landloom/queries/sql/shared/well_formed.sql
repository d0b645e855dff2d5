SELECT *, len(vertices) AS vertex_count,
    list_min([v.lon FOR v IN vertices]) AS west, list_min([v.lat FOR v IN vertices]) AS south,
    list_max([v.lon FOR v IN vertices]) AS east, list_max([v.lat FOR v IN vertices]) AS north
FROM (SELECT *, flatten(flatten(geometry)) AS vertices FROM $input)
WHERE len(geometry) > 0
    AND list_bool_and([coalesce(len(p) > 0, false) FOR p IN geometry])
    AND list_bool_and([coalesce(len(r) >= 4 AND r[1] = r[-1], false) FOR r IN flatten(geometry)])
    AND list_bool_and([coalesce(abs(v.lon) <= 180 AND abs(v.lat) <= 90, false) FOR v IN vertices])
