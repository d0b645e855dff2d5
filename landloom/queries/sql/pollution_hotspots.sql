-- uses: site_distances(sites)
WITH RECURSIVE links AS (
    SELECT location, site FROM sites_site_distances WHERE km <= 10 AND pm25 > 35.4 AND site_pm25 > 35.4
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.location, l.site FROM reach r JOIN links l ON l.location = r.site
)
SELECT location, pm25, hotspot, count(*) OVER members AS site_count, avg(pm25) OVER members AS mean_pm25
FROM (SELECT location, min(site) AS hotspot FROM reach GROUP BY location)
JOIN sites USING (location)
WINDOW members AS (PARTITION BY hotspot)
