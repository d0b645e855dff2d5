WITH tested AS (
    SELECT scene_id,
        west <= 100.65 AND east >= 100.45 AND south <= 14.45 AND north >= 14.25
            AND NOT isnan(east) AND NOT isnan(north) AS bounds_ok,
        acquired >= DATE '2023-01-01' AND acquired < DATE '2023-12-31' AS dates_ok,
        cloud_pct < 20 AS cloud_ok
    FROM scenes
)
SELECT coalesce(s.scene_id, p.scene_id) AS scene_id, s.scene_id IS NOT NULL AS catalogued,
    bounds_ok IS TRUE AS in_bounds, dates_ok IS TRUE AS in_dates, cloud_ok IS TRUE AS low_cloud,
    (bounds_ok AND dates_ok AND cloud_ok) IS TRUE AS usable,
    count(px) AS pixel_count,
    count(px) FILTER (qa60 & 1024 > 0) AS cloud_count,
    count(px) FILTER (qa60 & 2048 > 0) AS cirrus_count,
    count(px) FILTER (qa60 IS NULL) AS no_qa_count,
    count(px) FILTER (qa60 & 3072 = 0) AS clear_count
FROM tested s FULL JOIN scene_pixels p ON s.scene_id = p.scene_id
GROUP BY ALL
