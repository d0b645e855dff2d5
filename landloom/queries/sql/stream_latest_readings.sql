-- uses: readings
SELECT *
FROM readings
WHERE country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, location, pollutant
    ORDER BY "timestamp" DESC NULLS LAST, city NULLS LAST, value NULLS LAST, unit NULLS LAST, latitude, longitude,
        source_name NULLS LAST, averaged_over_in_hours NULLS LAST
) = 1
