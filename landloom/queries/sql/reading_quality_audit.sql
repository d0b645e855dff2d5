SELECT source_name, count(*) AS row_count,
    count(*) - (
        SELECT count(*) FROM (SELECT DISTINCT * FROM air_readings) d
        WHERE d.source_name IS NOT DISTINCT FROM r.source_name
    ) AS repeated_count,
    count(*) FILTER (location IS NULL OR city IS NULL) AS unnamed_count,
    count(*) FILTER ("timestamp" IS NULL) AS untimed_count,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS unlocated_count,
    count(latitude + longitude) FILTER (
        isnan(latitude) OR isnan(longitude) OR abs(latitude) > 90 OR abs(longitude) > 180
        OR (latitude = 0 AND longitude = 0)
    ) AS misplaced_count,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS no_value_count,
    count(*) FILTER (isfinite(value) AND value < 0) AS negative_count,
    (
        SELECT count(*)
        FROM (
            SELECT source_name
            FROM air_readings
            WHERE isfinite(value) AND country IS NOT NULL AND location IS NOT NULL AND pollutant IS NOT NULL
                AND "timestamp" IS NOT NULL
            GROUP BY source_name, country, location, pollutant, "timestamp"
            HAVING count(DISTINCT value) > 1
        ) c
        WHERE c.source_name IS NOT DISTINCT FROM r.source_name
    ) AS conflict_count
FROM air_readings r
GROUP BY source_name
