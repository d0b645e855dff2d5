-- uses: readings
SELECT country, city, pollutant, unit, date_trunc('hour', "timestamp") AS hour_start, count(*) AS reading_count,
    avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM readings WHERE "timestamp" IS NOT NULL AND isfinite(value) AND value >= 0)
GROUP BY ALL
