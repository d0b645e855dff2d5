-- uses: valid_pm25
SELECT country, location, date_trunc('hour', "timestamp") AS hour_start, count(*) AS reading_count,
    avg(value) AS hourly_mean
FROM valid_pm25
GROUP BY ALL
