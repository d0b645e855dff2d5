"""Zonal statistics of an image over bounding boxes and polygons.

Regions are rasterized to bitmasks of the cells they cover and equi-joined to the image on the mask position. These
joins use a sort-merge hint: a few regions can explode into billions of masks, which the optimizer's size estimate
misses, so it might otherwise broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import grid
from landloom.functions.grid import WORD_SHIFT
from landloom.operators.relational import first_row, join_lookup, summarize
from landloom.operators.vector.polygons import (
    deduplicate_geometries,
    filter_by_extent_overlap,
)
from landloom.operators.vector.rasterize import rasterize_to_masks, rasterize_to_runs
from landloom.operators.vector.zones import parse_outlines
from landloom.settings import LandUseSettings
from landloom.sources.scratch import materialize

MASK_WORD_KEYS = ["py", "word"]
# Bounding boxes are joined to the map in stripes of 2^4 rows.
BOX_STRIPE_SHIFT = 4


def hectares_per_class(land_use: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Build the map legend in class order, with each class's cell count, hectares and share of all mapped cells."""
    scheme = settings.scheme
    entries = ", ".join(
        f"struct({c}L AS class_id, count_if(class_id = {c}) AS cell_count,"
        f" nvl(sum(IF(class_id = {c}, hectares, 0)), 0) AS hectares,"
        f" try_divide(count_if(class_id = {c}), count(*)) AS share)"
        for c in scheme.ids
    )
    with_hectares = land_use.withColumn(
        "hectares", grid.cell_hectares("py", settings.grid)
    )
    labels = {
        "class_name": scheme.name,
        "thai_label": scheme.thai_label,
        "color": scheme.color,
    }
    return (
        summarize(with_hectares, [], legend=f"array({entries})")
        .selectExpr("inline(legend)")
        .withColumns({name: label("class_id") for name, label in labels.items()})
        .select("class_id", *labels, "cell_count", "hectares", "share")
    )


def hectares_per_area(
    areas: DataFrame, land_use: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Compute cell count, hectares and share per area and class, over mapped cells centred in its bounding box."""
    cell_range = grid.box_to_cell_range("box", settings.grid, settings.cells)
    extent_cols = list(cell_range)
    area_extents = areas.withColumns(cell_range).filter(
        "min_px <= max_px AND min_py <= max_py"
    )
    box_masks = (
        area_extents.select(*extent_cols)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(min_py >> {BOX_STRIPE_SHIFT}, max_py >> {BOX_STRIPE_SHIFT})) AS stripe",
        )
        .selectExpr(
            "*",
            f"explode(sequence(min_px >> {WORD_SHIFT}, max_px >> {WORD_SHIFT})) AS word",
        )
        .withColumn("mask", grid.span_mask("word", "min_px", "max_px"))
    )
    class_masks = _build_class_masks(land_use).withColumns(
        {
            "stripe": F.expr(f"py >> {BOX_STRIPE_SHIFT}"),
            "cell_hectares": grid.cell_hectares("py", settings.grid),
        }
    )
    overlaps = (
        class_masks.join(box_masks.hint("merge"), ["stripe", "word"])
        .filter("py BETWEEN min_py AND max_py AND mask & class_mask != 0")
        .selectExpr("*", "bit_count(mask & class_mask) AS cells")
    )
    totals = summarize(
        overlaps,
        [*extent_cols, "class_id"],
        cell_count="sum(cells)",
        hectares="sum(cells * cell_hectares)",
    )
    shares = totals.selectExpr(
        "*",
        f"cell_count / sum(cell_count) OVER (PARTITION BY {', '.join(extent_cols)}) AS share",
    )
    return join_lookup(area_extents, shares, extent_cols).select(
        "area_id", "class_id", "cell_count", "hectares", "share"
    )


def index_stats_per_zone(
    zones: DataFrame, cells: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Compute spectral index statistics over the cells covered by each zone that has a valid ``wkt``.

    Zones are deduplicated by WKT hash, so identical strings are parsed and aggregated only once.
    """
    hashed_zones = materialize(
        zones.selectExpr("zone_id", "wkt", "unhex(sha2(wkt, 256)) AS digest")
    )
    distinct_zones = first_row(hashed_zones, ["digest"], "zone_id").withColumnRenamed(
        "zone_id", "outline_id"
    )
    outlines = materialize(
        parse_outlines(distinct_zones).filter("geometry IS NOT NULL")
    )
    covered_cells = (
        cells.withColumns({"word": grid.word_index("px"), "bit": grid.bit_mask("px")})
        .join(
            rasterize_to_masks(outlines, ["outline_id"], settings).hint("merge"),
            MASK_WORD_KEYS,
        )
        .filter("mask & bit != 0")
    )
    aggregates = {
        "mean_ndvi": "avg(ndvi)",
        "min_ndvi": "min(ndvi)",
        "max_ndvi": "max(ndvi)",
        "mean_evi": "avg(evi)",
        "mean_ndwi": "avg(ndwi)",
        "mean_ndbi": "avg(ndbi)",
    }
    outline_stats = summarize(
        covered_cells, ["outline_id"], cell_count="count(*)", **aggregates
    )
    return (
        hashed_zones.drop("wkt")
        .join(outlines.join(outline_stats, "outline_id", "left"), "digest")
        .selectExpr("zone_id", "nvl(cell_count, 0) AS cell_count", *aggregates)
    )


def find_mismatched_polygons(
    polygons: DataFrame, land_use: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Find features in which another class has more mapped cells than the tagged class.

    Polygons with the same ID and class form one feature, and a cell covered by several of them counts once.
    """
    feature_keys = ["feature_id", "tag_class_id"]
    polygons_with_id = polygons.filter("feature_id IS NOT NULL").withColumnRenamed(
        "class_id", "tag_class_id"
    )
    geometries = deduplicate_geometries(
        filter_by_extent_overlap(polygons_with_id, settings.aoi), feature_keys
    )
    feature_masks = summarize(
        rasterize_to_masks(geometries, feature_keys, settings),
        [*feature_keys, *MASK_WORD_KEYS],
        mask="bit_or(mask)",
    )
    overlaps = _build_class_masks(land_use).join(
        feature_masks.hint("merge"), MASK_WORD_KEYS
    )
    class_counts = summarize(
        overlaps.selectExpr("*", "bit_count(mask & class_mask) AS cells"),
        feature_keys,
        tally=f"array({', '.join(f'sum(IF(class_id = {c}, cells, 0))' for c in settings.scheme.ids)})",
        cell_count="sum(cells)",
        tag_cell_count="sum(IF(class_id = tag_class_id, cells, 0))",
    )
    return (
        class_counts.withColumn("map_class_id", settings.scheme.leading("tally"))
        .selectExpr(
            *feature_keys,
            "map_class_id",
            "cell_count",
            "array_max(tally) AS map_cell_count",
            "tag_cell_count",
        )
        .filter("map_cell_count > tag_cell_count")
    )


def with_polygon_labels(
    cells: DataFrame, polygons: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Add ``label_class_id``, the class of the polygons covering each cell. It is null if none do or they conflict."""
    runs = (
        rasterize_to_runs(polygons, settings)
        .filter("NOT contested")
        .withColumn("run_word", grid.word_index("px"))
        .selectExpr(
            "run_word",
            "py AS run_py",
            "px AS run_px",
            "length",
            "class_id AS label_class_id",
        )
    )
    join_condition = F.expr(
        "py = run_py AND word = run_word AND px >= run_px AND px < run_px + length"
    )
    labelled = cells.withColumn("word", grid.word_index("px")).join(
        runs.hint("merge"), join_condition, "left"
    )
    return labelled.select(*cells.columns, "label_class_id")


def _build_class_masks(land_use: DataFrame) -> DataFrame:
    bits = land_use.withColumns(
        {"word": grid.word_index("px"), "bit": grid.bit_mask("px")}
    )
    return summarize(bits, [*MASK_WORD_KEYS, "class_id"], class_mask="bit_or(bit)")
