-- uses: banded(pm25_readings)
WITH ranked AS (
    SELECT *, location IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS located,
        row_number() OVER (
            PARTITION BY country, location, located
            ORDER BY "timestamp" DESC NULLS LAST, city NULLS LAST, value NULLS LAST) AS newness,
        CASE WHEN value IS NULL OR isnan(value) THEN ['gray', 'Unknown']
             WHEN value <= 15 THEN ['blue', 'Very good']
             WHEN value <= 25 THEN ['green', 'Good']
             WHEN value <= 37.5 THEN ['yellow', 'Moderate']
             WHEN value <= 75 THEN ['orange', 'Poor']
             ELSE ['red', 'Very poor'] END AS revised
    FROM pm25_readings_banded
    WHERE country IS NOT NULL
)
SELECT country, label AS old_label, revised[2] AS new_label, color AS old_color, revised[1] AS new_color,
    count(*) AS reading_count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    count(*) FILTER (located AND newness = 1) AS station_count
FROM ranked
GROUP BY country, label, color, revised
