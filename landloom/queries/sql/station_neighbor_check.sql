-- uses: hourly_pm25, stream_latest_readings
WITH stations AS MATERIALIZED (
    SELECT country, location, radians(longitude) AS lon, radians(latitude) AS lat
    FROM stream_latest_readings
    WHERE pollutant = 'pm25' AND location IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), around AS (
    SELECT s.country, s.location, h.hour_start, count(*) AS neighbor_count, median(h.hourly_mean) AS neighbor_median
    FROM stations s
    JOIN stations n ON (s.country != n.country OR s.location != n.location) AND 2 * 6371.0088 * asin(sqrt(least(1,
        sin((n.lat - s.lat) / 2) ^ 2 + cos(n.lat) * cos(s.lat) * sin((n.lon - s.lon) / 2) ^ 2))) <= 25
    JOIN hourly_pm25 h ON h.country = n.country AND h.location = n.location
    GROUP BY ALL
)
SELECT country, location, hour_start, hourly_mean, coalesce(neighbor_count, 0) AS neighbor_count, neighbor_median,
    hourly_mean / nullif(neighbor_median, 0) AS ratio
FROM hourly_pm25 JOIN stations USING (country, location) LEFT JOIN around USING (country, location, hour_start)
