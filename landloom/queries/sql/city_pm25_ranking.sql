-- uses: valid_pm25
SELECT country, "day", city,
    row_number() OVER (PARTITION BY country, "day" ORDER BY round(avg(mean), 6) DESC, city)::INT AS city_rank,
    avg(mean) AS mean_pm25, count(*) AS station_count
FROM (
    SELECT country, "timestamp"::DATE AS "day", city, location, avg(value) AS mean
    FROM valid_pm25
    WHERE city IS NOT NULL
    GROUP BY ALL
)
GROUP BY country, "day", city
QUALIFY city_rank <= 10
