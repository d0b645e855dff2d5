-- uses: samples, feature_image
WITH train AS (
    SELECT point_id, class_id, [b2, b3, b4, b8, b11, b12, ndvi, evi, ndwi, ndbi] AS spectrum
    FROM samples WHERE split = 'train'
), cells AS (
    SELECT px, py, [b2, b3, b4, b8, b11, b12, ndvi, evi, ndwi, ndbi] AS spectrum
    FROM feature_image WHERE list_count(spectrum) = 10
), units AS (
    SELECT list(unit ORDER BY feature) AS unit
    FROM (
        SELECT feature, if(min(spectrum[feature]) < max(spectrum[feature]), stddev_pop(spectrum[feature]), 'inf') AS unit
        FROM train, range(1, 11) features(feature)
        GROUP BY feature
    )
), scaled_train AS MATERIALIZED (
    SELECT point_id, class_id, [spectrum[f] / unit[f] FOR f IN range(1, 11)] AS place FROM train, units
), scaled_cells AS MATERIALIZED (
    SELECT px, py, [spectrum[f] / unit[f] FOR f IN range(1, 11)] AS place FROM cells, units
), nearest AS (
    SELECT px, py, min({distance: list_distance(c.place, t.place), point_id: point_id, class_id: class_id}) AS best
    FROM scaled_cells c, scaled_train t
    GROUP BY px, py
)
SELECT px, py, best.point_id, best.class_id, if(best.distance < 1e-9, 0, best.distance) AS distance
FROM cells LEFT JOIN nearest USING (px, py)
