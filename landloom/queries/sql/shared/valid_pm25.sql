-- uses: pm25_readings
SELECT DISTINCT *
FROM pm25_readings
WHERE country IS NOT NULL AND location IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(value) AND value >= 0
