-- uses: composite
SELECT px, py, levels[1] AS red, levels[2] AS green, levels[3] AS blue
FROM (
    SELECT px, py,
        [CASE WHEN m < 0 THEN 0 WHEN m > 3000 THEN 255 ELSE (255 * (2 * m)::INT + 3000) // 6000 END
            FOR m IN [b4, b3, b2]] AS levels
    FROM composite
)
