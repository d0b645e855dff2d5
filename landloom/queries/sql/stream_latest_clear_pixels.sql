SELECT px, py, scene_id, acquired, COLUMNS('^b\d+$') * 1e-4
FROM scene_pixels JOIN scenes USING (scene_id)
WHERE acquired IS NOT NULL AND cloud_pct < 20 AND qa60 & 3072 = 0 AND COLUMNS('^b\d+$') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY px, py ORDER BY acquired DESC, scene_id DESC) = 1
