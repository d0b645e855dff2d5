-- uses: banded(pm25_readings)
SELECT country, location, "timestamp"::DATE + age::INT AS "day", "timestamp" AS measured_at, pm25,
    age::INT AS age_days, label
FROM pm25_readings_banded, range(7) AS ages (age)
WHERE country IS NOT NULL AND location IS NOT NULL AND "timestamp" IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, location, "day" ORDER BY "timestamp" DESC, pm25 NULLS LAST) = 1
