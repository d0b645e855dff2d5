-- uses: sites
SELECT p.*, s.location AS site, s.pm25 AS site_pm25,
    2 * 6371.0088 * asin(sqrt(least(1,
        sin(radians(p.lat - s.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(p.lon - s.lon) / 2) ^ 2))) AS km
FROM $input p, sites s
