-- uses: banded(valid_pm25)
SELECT country, location, "timestamp"::DATE AS "day", min("timestamp") AS first_at, max("timestamp") AS last_at,
    max(pm25) AS peak_pm25, first("timestamp" ORDER BY pm25 DESC, "timestamp") AS peak_at, arg_max(label, pm25) AS label
FROM valid_pm25_banded
WHERE pm25 > 55.4
GROUP BY ALL
