-- uses: scene_indices
-- Least squares by successive simple regressions: the cosine is first taken out of the sine.
WITH waves AS (
    SELECT px, py, ndvi, 2 * pi() * (acquired - DATE '2023-01-01') / 365 AS angle, cos(angle) AS c, sin(angle) AS s
    FROM scene_indices
    WHERE ndvi IS NOT NULL
    QUALIFY count(DISTINCT month(acquired)) OVER (PARTITION BY px, py) >= 4
), pure_sine AS (
    SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY px, py) AS rest FROM waves
), sine_fit AS (
    SELECT *, regr_slope(ndvi, rest) OVER (PARTITION BY px, py) AS b FROM pure_sine
), fit AS (
    SELECT *, regr_slope(ndvi - b * s, c) OVER cell AS a, regr_intercept(ndvi - b * s, c) OVER cell AS base
    FROM sine_fit
    WINDOW cell AS (PARTITION BY px, py)
), cells AS (
    SELECT px, py, count(*) AS observation_count, min(base) AS level, min(sqrt(a * a + b * b)) AS height,
        min(atan2(b, a)) AS phase, sqrt(avg((ndvi - base - a * c - b * s) ^ 2)) AS misfit
    FROM fit
    GROUP BY px, py
)
SELECT px, py, observation_count, level, if(height < 1e-9, 0, height) AS amplitude,
    if(height < 1e-9, NULL, (phase + if(phase < 0, 2 * pi(), 0)) * 365 / (2 * pi())) AS peak_day,
    if(misfit < 1e-9, 0, misfit) AS rmse
FROM cells
