-- uses: latest_readings
SELECT location, city, latitude, longitude, count(*) AS reading_count,
    max(value) FILTER (pollutant = 'pm25') AS pm25,
    count(*) FILTER (pollutant = 'pm25') > 0 AS has_pm25
FROM latest_readings
WHERE location IS NOT NULL AND city IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY ALL
