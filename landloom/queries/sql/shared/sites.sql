-- uses: latest_readings
SELECT location, value AS pm25, longitude AS lon, latitude AS lat
FROM latest_readings
WHERE pollutant = 'pm25' AND location IS NOT NULL AND isfinite(value) AND value >= 0
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
