SELECT 0 AS box, 100.45e0 AS west, 14.25e0 AS south, 100.65e0 AS east, 14.45e0 AS north
