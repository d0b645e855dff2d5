SELECT px, py, date_trunc('quarter', acquired)::DATE AS quarter_start, count(*) AS observation_count,
    count(*) FILTER (qa60 & 3072 = 0) AS clear_count,
    median(COLUMNS('^b\d+$')::DOUBLE) FILTER (qa60 & 3072 = 0) * 1e-4
FROM scene_pixels JOIN scenes USING (scene_id)
WHERE acquired IS NOT NULL AND cloud_pct < 20
GROUP BY px, py, quarter_start
