-- uses: observations
SELECT px, py, scene_id, acquired, (b8 - b4) / (b8::BIGINT + b4) AS ndvi, COLUMNS('^b\d+$') * 1e-4
FROM observations
WHERE b4 >= 0 AND b8 >= 0 AND b4::BIGINT + b8 > 0
QUALIFY row_number() OVER (PARTITION BY px, py ORDER BY ndvi DESC, acquired DESC, scene_id DESC) = 1
