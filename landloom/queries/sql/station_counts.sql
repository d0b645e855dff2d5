-- uses: stream_latest_readings
SELECT country, count(latitude) AS latest_count, count(DISTINCT location) AS station_count,
    count(DISTINCT (location, city, latitude, longitude)) FILTER (
        location IS NOT NULL AND city IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    ) AS marker_count,
    max("timestamp") AS newest
FROM (SELECT DISTINCT country FROM air_readings WHERE country IS NOT NULL)
LEFT JOIN stream_latest_readings USING (country)
GROUP BY country
