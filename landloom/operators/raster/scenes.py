"""Scene selection and cloud masking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.functions.grid import in_range
from landloom.functions.literals import double
from landloom.functions.sketches import quantile_sketch, estimate_quantile
from landloom.functions.spectral import (
    BANDS,
    CIRRUS_BIT,
    CLOUD_BIT,
    indices,
    is_clear,
    reflectances,
)
from landloom.operators.relational import apply_join_hint, summarize
from landloom.settings import LandUseSettings
from landloom.sources.namespace import create_literal_df

# Maximum number of scene IDs pushed down to the pixel scan as an IN filter. Larger selections use only the join.
MAX_LISTED_SCENES = 5000


def build_scene_filters(settings: LandUseSettings) -> dict[str, str]:
    """Return the SQL predicates that a usable scene must satisfy, keyed by name."""
    aoi = settings.aoi
    return {
        # Spark orders NaN above all numbers, so the lower-bound checks must exclude it.
        "in_bounds": f"""
            west <= {double(aoi.east)} AND east >= {double(aoi.west)} AND NOT isnan(east)
            AND south <= {double(aoi.north)} AND north >= {double(aoi.south)} AND NOT isnan(north)""",
        "in_dates": f"acquired >= DATE '{settings.start_date}' AND acquired < DATE '{settings.end_date}'",
        "low_cloud": f"cloud_pct < {double(settings.max_cloud_pct)}",
    }


def clear_observations(
    scenes: DataFrame, pixels: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Return the cloud-free pixels of usable scenes with their ``acquired`` date, without clipping them."""
    usable_scenes = scenes.filter(" AND ".join(build_scene_filters(settings).values()))
    return _join_scene_dates(pixels.filter(is_clear("qa60")), usable_scenes)


def get_archive_observations(
    scenes: DataFrame, pixels: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Return all pixels, including cloudy ones, of dated low-cloud scenes, regardless of year or footprint."""
    return _join_scene_dates(
        pixels,
        scenes.filter(
            f"acquired IS NOT NULL AND {build_scene_filters(settings)['low_cloud']}"
        ),
    )


def clip(cells: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Keep rows whose cell centre lies in the area of interest."""
    return cells.filter(in_range("px", "py", settings.cells))


def with_features(cells: DataFrame) -> DataFrame:
    """Scale the bands from digital numbers to reflectance, and add the spectral indices."""
    return cells.withColumns(reflectances()).withColumns(indices())


def screen_scenes(
    scenes: DataFrame, pixels: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Report filter results and cloud mask pixel counts for every scene in the catalogue or the pixel table."""
    conditions = {
        "pixel_count": "true",
        "cloud_count": f"qa60 & {CLOUD_BIT} != 0",
        "cirrus_count": f"qa60 & {CIRRUS_BIT} != 0",
        "no_qa_count": "qa60 IS NULL",
        "clear_count": "clear",
    }
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    scene_filters = build_scene_filters(settings)
    flags = {
        "catalogued": "listed",
        **scene_filters,
        "usable": " AND ".join(scene_filters.values()),
    }
    return (
        scenes.selectExpr("*", "true AS listed")
        .join(
            summarize(
                pixels.withColumn("clear", is_clear("qa60")), ["scene_id"], **counts
            ),
            "scene_id",
            "full",
        )
        .selectExpr(
            "scene_id",
            *(f"({predicate}) IS TRUE AS {name}" for name, predicate in flags.items()),
            *(f"nvl({name}, 0) AS {name}" for name in counts),
        )
    )


def estimate_stretch_limits(
    pixels: DataFrame, low: float = 0.02, high: float = 0.98
) -> DataFrame:
    """Estimate the ``low`` and ``high`` quantiles of clear values per scene and band, using fixed-size sketches."""
    sketches = summarize(
        pixels.filter(is_clear("qa60")),
        ["scene_id"],
        **{f"{band}_count": f"count({band})" for band in BANDS},
        **{f"{band}_sketch": quantile_sketch(band) for band in BANDS},
    )
    stack_args = ", ".join(f"'{band}', {band}_count, {band}_sketch" for band in BANDS)
    return (
        sketches.selectExpr(
            "scene_id",
            f"stack({len(BANDS)}, {stack_args}) AS (band, value_count, sketch)",
        )
        .filter("value_count > 0")
        .withColumns(
            {
                "low_dn": estimate_quantile("sketch", low),
                "high_dn": estimate_quantile("sketch", high),
            }
        )
        .drop("sketch")
    )


def _join_scene_dates(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Join pixels to the given scenes' dates. Short ID lists are pushed down so the scan can skip other row groups."""
    dates = scenes.select("scene_id", "acquired")
    scene_rows = dates.take(MAX_LISTED_SCENES + 1)
    if 0 < len(scene_rows) <= MAX_LISTED_SCENES:
        pixels = pixels.filter(
            f"scene_id IN ({', '.join(f'{scene.scene_id}L' for scene in scene_rows)})"
        )
        dates = apply_join_hint(
            create_literal_df(
                pixels.sparkSession, scene_rows, "scene_id bigint, acquired date"
            ),
            len(scene_rows),
        )
    return pixels.join(dates, "scene_id")
