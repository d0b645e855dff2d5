"""Conversions between coordinates and imagery grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.geometry import EDGES
from landloom.functions.literals import double
from landloom.settings import CellRange, Grid

# Sets of cells are stored as bitmasks. Bit ``px & 63`` of word ``px >> 6`` represents cell ``px`` of a grid row.
WORD_SHIFT = 6
WORD_CELLS = 1 << WORD_SHIFT


def point_to_cell(lon: str, lat: str, grid: Grid) -> dict[str, Column]:
    """Return ``px`` and ``py`` of the cell containing a point; null for null or non-finite input, or on overflow."""
    size = double(grid.cell_degrees)
    return {
        "px": F.expr(
            f"try_cast(floor((nanvl({lon}, NULL) - {double(grid.west)}) / {size}) AS int)"
        ),
        "py": F.expr(
            f"try_cast(floor(({double(grid.north)} - nanvl({lat}, NULL)) / {size}) AS int)"
        ),
    }


def cell_centre(px: str, py: str, grid: Grid) -> dict[str, Column]:
    """Return ``lon`` and ``lat`` of a cell's centre."""
    return {
        "lon": F.expr(_centre_lon_sql(px, grid)),
        "lat": F.expr(_centre_lat_sql(py, grid)),
    }


def row_latitude(py: str, grid: Grid) -> Column:
    """Return the latitude of a grid row's centre line."""
    return F.expr(_centre_lat_sql(py, grid))


def cell_hectares(py: str, grid: Grid) -> Column:
    """Return the ground area, in hectares, of one cell in a grid row."""
    return F.expr(
        f"{double(grid.cell_metres**2 / 10_000)} * cos(radians({_centre_lat_sql(py, grid)}))"
    )


def in_range(px: str, py: str, cells: CellRange) -> Column:
    """Return true if the cell is within the inclusive range."""
    return F.expr(
        f"{px} BETWEEN {cells.min_px} AND {cells.max_px} AND {py} BETWEEN {cells.min_py} AND {cells.max_py}"
    )


def box_to_cell_range(box: str, grid: Grid, clip: CellRange) -> dict[str, Column]:
    """Return the column and row bounds of the cells whose centre is in a box, clipped to ``clip``.

    The range is empty if a minimum exceeds its maximum.
    """
    size = double(grid.cell_degrees)
    west, south, east, north = (
        f"least(greatest({box}.{edge}, -360), 360)" for edge in EDGES
    )
    left, right = (
        f"floor(({lon} - {double(grid.west)}) / {size})" for lon in (west, east)
    )
    top, bottom = (
        f"floor(({double(grid.north)} - {lat}) / {size})" for lat in (north, south)
    )
    return {
        "min_px": F.expr(
            f"int(greatest({left} + int({_centre_lon_sql(left, grid)} < {west}), {clip.min_px}))"
        ),
        "max_px": F.expr(
            f"int(least({right} - int({_centre_lon_sql(right, grid)} > {east}), {clip.max_px}))"
        ),
        "min_py": F.expr(
            f"int(greatest({top} + int({_centre_lat_sql(top, grid)} > {north}), {clip.min_py}))"
        ),
        "max_py": F.expr(
            f"int(least({bottom} - int({_centre_lat_sql(bottom, grid)} < {south}), {clip.max_py}))"
        ),
    }


def corners_to_polygon(rings: str, grid: Grid) -> Column:
    """Convert rings of ``(x, y)`` grid corners to a lon/lat polygon, rounded to nine decimal places."""
    lon = f"{double(grid.west)} + corner.x * {double(grid.cell_degrees)}"
    lat = f"{double(grid.north)} - corner.y * {double(grid.cell_degrees)}"
    return F.expr(
        f"""
        transform({rings}, ring -> transform(ring, corner ->
            struct(rint(({lon}) * 1e9) / 1e9 AS lon, rint(({lat}) * 1e9) / 1e9 AS lat)))"""
    )


def pack_cell(px: str, py: str) -> Column:
    """Pack a cell into a BIGINT that sorts by ``py``, then ``px``. Spark radix-sorts a single key, but not a pair."""
    return F.expr(f"shiftleft(bigint({py}), 32) | ({px} + 2147483648L)")


def unpack_cell(cell: str, px: str = "px", py: str = "py") -> list[Column]:
    """Unpack a :func:`pack_cell` key into two columns with the given names."""
    return [
        F.expr(f"int(({cell} & 4294967295L) - 2147483648L) AS {px}"),
        F.expr(f"int(shiftright({cell}, 32)) AS {py}"),
    ]


def word_index(px: str) -> Column:
    """Return the index of the bitmask word that contains a grid column."""
    return F.expr(f"shiftright({px}, {WORD_SHIFT})")


def bit_mask(px: str) -> Column:
    """Return a bitmask with only the grid column's bit set."""
    return F.expr(f"shiftleft(1L, {px} & {WORD_CELLS - 1})")


def span_mask(word: str, first_px: str, last_px: str) -> Column:
    """Return a word's bitmask for the grid columns from ``first_px`` to ``last_px``, inclusive."""
    return F.expr(
        f"{_mask_from_sql(word, first_px)} & ~{_mask_from_sql(word, f'{last_px} + 1')}"
    )


def row_crossings(edges: str, py: str, grid: Grid) -> Column:
    """Return, per polygon, the first grid column east of each point where an edge crosses a row's centre line."""
    lat = _centre_lat_sql(py, grid)
    offset = (
        f"e.x1 - {double(grid.west)} + ({lat} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)"
    )
    return F.expr(f"""
        transform({edges}, sides -> transform(
            filter(sides, e -> (e.y1 > {lat}) != (e.y2 > {lat})),
            e -> int(ceil(({offset}) / {double(grid.cell_degrees)} - 0.5D))))""")


def even_odd_mask(word: str, crossings: str) -> Column:
    """Return a word's bitmask of cells in any polygon. Each :func:`row_crossings` entry toggles cells to its east."""
    return F.expr(
        f"""
        aggregate({crossings}, 0L, (covered, columns) ->
            covered | aggregate(columns, 0L, (inside, x) -> inside ^ {_mask_from_sql(word, "x")}))"""
    )


def _mask_from_sql(word: str, px: str) -> str:
    bit = f"({px} - {word} * {WORD_CELLS})"
    return f"IF({bit} >= {WORD_CELLS}, 0L, shiftleft(-1L, greatest({bit}, 0)))"


def _centre_lon_sql(px: str, grid: Grid) -> str:
    return f"({double(grid.west)} + ({px} + 0.5D) * {double(grid.cell_degrees)})"


def _centre_lat_sql(py: str, grid: Grid) -> str:
    return f"({double(grid.north)} - ({py} + 0.5D) * {double(grid.cell_degrees)})"
