-- uses: sites
-- Every node in a generous window around a site; near a pole, the window goes all the way about the globe.
WITH windows AS (
    SELECT floor(lon / 0.05)::INT AS gx, floor(lat / 0.05)::INT AS gy, if(abs(lat) < 70, 20, 3600) AS reach FROM sites
), nodes AS (
    SELECT DISTINCT ((gx + dx + 10800) % 7200 - 3600)::INT AS gx, (gy + dy)::INT AS gy
    FROM (SELECT *, unnest(generate_series(-reach, reach)) AS dx FROM windows), generate_series(-6, 6) AS steps (dy)
)
SELECT *, (gx + 0.5e0) * 0.05e0 AS lon, (gy + 0.5e0) * 0.05e0 AS lat FROM nodes WHERE gy BETWEEN -1800 AND 1799
