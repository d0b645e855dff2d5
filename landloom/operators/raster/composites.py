"""Composites that reduce many observations to one value per cell and band. Each shuffles the pixels once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.formulas import compile_formula
from landloom.functions.grid import pack_cell, unpack_cell
from landloom.functions.numeric import all_not_null
from landloom.functions.spectral import (
    BANDS,
    FEATURES,
    REFLECTANCE_PER_DN,
    display_channel,
    is_clear,
    reflectances,
)
from landloom.operators.medians import compute_small_group_medians
from landloom.operators.raster.scenes import clear_observations, clip, with_features
from landloom.operators.relational import first_row, summarize
from landloom.settings import LandUseSettings, Stretch

# Limits the rank error of preview medians to 1/50 of a cell's observation count.
PREVIEW_ACCURACY = 50

LATEST_OBSERVATION_ORDER = "acquired DESC, scene_id DESC"


def pack_cell_key(df: DataFrame) -> DataFrame:
    """Replace ``px`` and ``py`` with the single grouping key ``cell``."""
    return df.withColumn("cell", pack_cell("px", "py")).drop("px", "py")


def unpack_cell_key(df: DataFrame) -> DataFrame:
    """Reverse :func:`pack_cell_key`, placing ``px`` and ``py`` first."""
    return df.select(*unpack_cell("cell"), "*").drop("cell")


def build_median_composite(
    observations: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``clear_count`` and each band's exact median, grouped by cell and ``period_cols``."""
    return unpack_cell_key(
        compute_small_group_medians(
            pack_cell_key(observations),
            ["cell", *period_cols],
            BANDS,
            clear_count="count(*)",
        )
    )


def build_feature_image(
    scenes: DataFrame, pixels: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Compute the ten features for each cell in the area of interest that has a clear observation.

    Indices are computed from the median bands, not as medians of per-observation indices. Training and classification
    both use this image.
    """
    observations = clip(clear_observations(scenes, pixels, settings), settings)
    return with_features(build_median_composite(observations)).drop("clear_count")


def filter_complete_cells(image: DataFrame) -> DataFrame:
    """Keep rows where all ten features are non-null."""
    return image.filter(all_not_null(*FEATURES))


def to_true_color(image: DataFrame, stretch: Stretch = Stretch()) -> DataFrame:
    """Convert three bands of a feature image to 8-bit red, green and blue channels."""
    # A median is a multiple of 0.5 digital numbers. Recover it exactly so that half levels round the right way.
    half_dn_per_reflectance = round(2 / REFLECTANCE_PER_DN)
    channels = {
        channel: display_channel(
            f"rint({band} * {half_dn_per_reflectance}) / 2",
            stretch.black,
            stretch.white,
        )
        for channel, band in {
            "red": stretch.red,
            "green": stretch.green,
            "blue": stretch.blue,
        }.items()
    }
    return image.withColumns(channels).select("px", "py", *channels)


def evaluate_formulas(
    image: DataFrame, formulas: Mapping[str, str], bindings: Mapping[str, str]
) -> DataFrame:
    """Return one ``value`` row per cell and named formula. ``bindings`` maps variables to the image's bands."""
    if not formulas:
        raise ValueError("At least one formula is needed")
    if unknown_bands := sorted(set(bindings.values()) - set(image.columns)):
        raise ValueError(f"The image has no band named {', '.join(unknown_bands)}")
    results = [
        F.struct(
            F.lit(name).alias("formula"),
            compile_formula(formula, bindings).alias("value"),
        )
        for name, formula in formulas.items()
    ]
    return image.select("px", "py", F.inline(F.array(*results)))


def compute_quarterly_medians(observations: DataFrame) -> DataFrame:
    """Compute median reflectances per cell and calendar quarter. A fully cloudy quarter keeps a row with null bands."""
    masked = pack_cell_key(
        observations.withColumn("clear", is_clear("qa60"))
    ).selectExpr(
        "cell",
        "trunc(acquired, 'QUARTER') AS quarter_start",
        "clear",
        *(f"IF(clear, {band}, NULL) AS {band}" for band in BANDS),
    )
    medians = compute_small_group_medians(
        masked,
        ["cell", "quarter_start"],
        BANDS,
        observation_count="count(*)",
        clear_count="count_if(clear)",
    )
    return unpack_cell_key(medians).withColumns(reflectances())


def build_preview_composite(observations: DataFrame) -> DataFrame:
    """Approximate median reflectances per cell, using sketches whose size does not grow with the scene count."""
    medians = {
        band: f"percentile_approx({band}, 0.5, {PREVIEW_ACCURACY})" for band in BANDS
    }
    cells = summarize(
        pack_cell_key(observations).repartition("cell"),
        ["cell"],
        clear_count="count(*)",
        **medians,
    )
    return unpack_cell_key(cells).withColumns(reflectances())


def build_greenest_composite(observations: DataFrame) -> DataFrame:
    """Select the observation with the highest NDVI for each cell, breaking ties by latest acquisition."""
    # Compute NDVI from digital numbers so that equal ratios give identical doubles; after scaling they might not.
    candidates = observations.filter(
        "b4 >= 0 AND b8 >= 0 AND (b4 > 0 OR b8 > 0)"
    ).selectExpr(
        "px",
        "py",
        "scene_id",
        "acquired",
        "(b8 - b4) / (double(b8) + b4) AS ndvi",
        *BANDS,
    )
    greenest = first_row(
        pack_cell_key(candidates), ["cell"], f"ndvi DESC, {LATEST_OBSERVATION_ORDER}"
    )
    return unpack_cell_key(greenest).withColumns(reflectances())


def get_complete_clear_observations(observations: DataFrame) -> DataFrame:
    """Return the clear observations that have all six bands, scaled to reflectance."""
    complete = observations.filter(is_clear("qa60") & all_not_null(*BANDS))
    return complete.select("px", "py", "scene_id", "acquired", *BANDS).withColumns(
        reflectances()
    )


def newest_views(views: DataFrame) -> DataFrame:
    """Return the latest observation for each cell."""
    return unpack_cell_key(
        first_row(pack_cell_key(views), ["cell"], LATEST_OBSERVATION_ORDER)
    )
