-- uses: hourly_pm25
WITH unhealthy AS (
    SELECT *, hour_start - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour_start) OVER station AS begins
    FROM hourly_pm25
    WHERE round(hourly_mean, 6) > 55.4
    WINDOW station AS (PARTITION BY country, location ORDER BY hour_start)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY country, location ORDER BY hour_start) AS episode FROM unhealthy
)
SELECT country, location, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    count(*) AS hour_count, max(hourly_mean) AS peak_pm25, avg(hourly_mean) AS mean_pm25
FROM numbered
GROUP BY country, location, episode
