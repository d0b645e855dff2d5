-- uses: observations
SELECT px, py, count(DISTINCT acquired) AS observed_days, count(DISTINCT acquired) FILTER (b3 > b8) AS wet_days,
    wet_days / observed_days AS frequency,
    min(acquired) FILTER (b3 > b8) AS first_wet, max(acquired) FILTER (b3 > b8) AS last_wet
FROM observations
WHERE b3 >= 0 AND b8 >= 0 AND NOT (b3 = 0 AND b8 = 0)
GROUP BY px, py
