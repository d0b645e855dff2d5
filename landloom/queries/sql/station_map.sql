-- uses: banded(markers)
SELECT *, location || ' (' || label || ')' AS tooltip
FROM (
    SELECT location, city, latitude, longitude, reading_count, pm25, color,
        CASE WHEN has_pm25 THEN label ELSE 'No PM2.5 data' END AS label
    FROM markers_banded
)
