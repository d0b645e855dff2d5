-- uses: readings
SELECT country, location, city, latitude, longitude, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    count(*) AS reading_count, count(*) OVER station AS site_count,
    max("timestamp") = max(max("timestamp")) OVER station AS is_current
FROM readings
WHERE country IS NOT NULL AND location IS NOT NULL AND "timestamp" IS NOT NULL
    AND isfinite(latitude) AND isfinite(longitude)
GROUP BY country, location, city, latitude, longitude
WINDOW station AS (PARTITION BY country, location)
QUALIFY site_count > 1
