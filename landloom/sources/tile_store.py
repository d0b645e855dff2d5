"""Tile pyramid storage, partitioned so that a single tile can be read without scanning the whole layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.sources.namespace import Namespace, conform_to_schema
from landloom.sources.tables import Table

_PIXEL_COLUMNS = {
    **dict.fromkeys(("zoom", "tile_x", "tile_y", "pixel_x", "pixel_y"), "int"),
    "cell_count": "bigint",
}
TRUE_COLOR_TILES = Table(
    "true_color_tiles", {**_PIXEL_COLUMNS, "red": "int", "green": "int", "blue": "int"}
)
LAND_USE_TILES = Table(
    "land_use_tiles", {**_PIXEL_COLUMNS, "class_id": "bigint", "color": "string"}
)

# Partition by 16x16 metatile (the `sheet` column): one partition per tile would create millions of small files.
SHEET_SHIFT = 4
_METATILE_FORMAT = "z%dx%dy%d"


def write_tiles(target: Namespace, layer: Table, pixels: DataFrame) -> DataFrame:
    """Overwrite a layer with a pyramid's pixels and return the stored rows. A failed write keeps the old pyramid."""
    metatile_expr = f"format_string('{_METATILE_FORMAT}', zoom, tile_x >> {SHEET_SHIFT}, tile_y >> {SHEET_SHIFT}) AS sheet"
    partitioned_df = (
        conform_to_schema(pixels, layer)
        .selectExpr("*", metatile_expr)
        .hint("rebalance", "sheet")
    )
    sorted_df = partitioned_df.sortWithinPartitions("sheet", "tile_x", "tile_y")
    return target.replace_with(layer, sorted_df.write.partitionBy("sheet"))


def read_tile(source: Namespace, layer: Table, zoom: int, x: int, y: int) -> DataFrame:
    """Read the pixels of one tile, scanning only its metatile partition."""
    metatile_key = _METATILE_FORMAT % (zoom, x >> SHEET_SHIFT, y >> SHEET_SHIFT)
    pixels = source.spark.read.schema(f"{layer.schema}, sheet string").parquet(
        source.path(layer)
    )
    return pixels.filter(
        f"sheet = '{metatile_key}' AND tile_x = {x:d} AND tile_y = {y:d}"
    ).drop("sheet")
