-- uses: sides($input)
-- Along a grid row, a polygon is entered at every odd crossing of its sides and left at the next.
WITH grid_rows AS (
    SELECT py::INT AS py, 14.45e0 - (py + 0.5e0) * (10 / 111319.49e0) AS lat FROM range(2226) AS numbers (py)
), crossings AS (
    SELECT shape, part, py, (x1 + (lat - y1) / (y2 - y1) * (x2 - x1) - 100.45e0) / (10 / 111319.49e0) - 0.5e0 AS x
    FROM $input_sides JOIN grid_rows ON least(y1, y2) <= lat AND greatest(y1, y2) > lat
), spans AS (
    SELECT shape, py, greatest(ceil(x), 0)::INT AS first_px, least(floor(lead(x) OVER eastward), 2225)::INT AS last_px
    FROM crossings
    WINDOW eastward AS (PARTITION BY shape, part, py ORDER BY x)
    QUALIFY row_number() OVER eastward % 2 = 1
)
SELECT DISTINCT shape, unnest(generate_series(first_px, last_px))::INT AS px, py FROM spans
