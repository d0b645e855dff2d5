-- uses: readings
WITH reports AS (
    SELECT DISTINCT country, location, "timestamp" AS last_report
    FROM readings
    WHERE country IS NOT NULL AND location IS NOT NULL AND "timestamp" IS NOT NULL
), gaps AS (
    SELECT *, lead(last_report) OVER (PARTITION BY country, location ORDER BY last_report) AS next_report,
        max(last_report) OVER () AS newest
    FROM reports
)
SELECT * EXCLUDE (newest), (epoch_us(coalesce(next_report, newest)) - epoch_us(last_report)) / 3600e6 AS silent_hours
FROM gaps
WHERE coalesce(next_report, newest) > last_report + INTERVAL 24 HOUR
