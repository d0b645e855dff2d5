SELECT *,
    CASE WHEN b8 >= 0 AND b4 >= 0 AND b8 + b4 > 1e-9 THEN (b8 - b4) / (b8 + b4) END AS ndvi,
    CASE WHEN abs(b8 + 6 * b4 - 7.5 * b2 + 1) > 1e-9 THEN 2.5 * (b8 - b4) / (b8 + 6 * b4 - 7.5 * b2 + 1) END AS evi,
    CASE WHEN b3 >= 0 AND b8 >= 0 AND b3 + b8 > 1e-9 THEN (b3 - b8) / (b3 + b8) END AS ndwi,
    CASE WHEN b11 >= 0 AND b8 >= 0 AND b11 + b8 > 1e-9 THEN (b11 - b8) / (b11 + b8) END AS ndbi
FROM $input
