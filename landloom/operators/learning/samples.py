"""Labelled sample preparation, train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions.hashing import seeded_uniform
from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme
from landloom.functions.literals import double
from landloom.functions.numeric import all_finite
from landloom.functions.spectral import FEATURES, indices
from landloom.functions.sphere import is_valid_coordinate
from landloom.operators.medians import compute_large_group_medians
from landloom.operators.relational import summarize
from landloom.settings import LandUseSettings

TRAIN, TEST = "split = 'train'", "split = 'test'"

# Blocks of 1/64 degree are assigned to five folds so that adjacent blocks never share a fold.
FOLD_COUNT = 5
FOLD_BLOCKS_PER_DEGREE = 64
# Labelled cells are split in squares of this many cells per side, so that neighbours mostly share a split.
SPLIT_SQUARE_CELLS = 4


def prepare_samples(
    spectra: DataFrame, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Add spectral indices to the reflectances, and keep the rows with a known class and ten finite features."""
    return (
        spectra.filter(scheme.holds("class_id"))
        .withColumns(indices())
        .filter(all_finite(*FEATURES))
    )


def split_by_id(samples: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Add a ``random_value`` and the derived ``split``. Rows with the same ``point_id`` always get the same split."""
    # Label sampling keeps the lowest hashes under the unprefixed seed, so reusing it would put every point in train.
    hashed = samples.withColumn(
        "random_value", seeded_uniform("point_id", f"split_{settings.seed}")
    )
    return hashed.selectExpr(
        "*",
        f"IF(random_value < {double(settings.train_fraction)}, 'train', 'test') AS split",
    )


def split_by_square(
    cells: DataFrame, label_col: str, settings: LandUseSettings
) -> DataFrame:
    """Add a train/test ``split`` by assigning each cell's square to one of ten buckets; null for unlabelled cells."""
    bucket_fraction = f"pmod(floor(px / {SPLIT_SQUARE_CELLS}) + 3 * floor(py / {SPLIT_SQUARE_CELLS}), 10) / 10"
    split_expr = (
        f"IF({bucket_fraction} < {double(settings.train_fraction)}, 'train', 'test')"
    )
    return cells.selectExpr(
        "*", f"CASE WHEN {label_col} IS NOT NULL THEN {split_expr} END AS split"
    )


def with_spatial_fold(samples: DataFrame) -> DataFrame:
    """Keep the samples with valid coordinates and add the ``fold`` of their spatial block."""
    i, j = (f"floor({axis} * {FOLD_BLOCKS_PER_DEGREE})" for axis in ("lon", "lat"))
    return samples.filter(is_valid_coordinate("lon", "lat")).selectExpr(
        "*", f"int(pmod({i} + 2 * {j}, {FOLD_COUNT})) AS fold"
    )


def count_by_split(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count total, train and test samples per group, or overall if ``keys`` is empty."""
    return summarize(
        samples,
        keys,
        sample_count="count(*)",
        train_count=f"count_if({TRAIN})",
        test_count=f"count_if({TEST})",
    )


def compute_spectral_profiles(samples: DataFrame) -> DataFrame:
    """Compute summary statistics, including the exact median, for each class and feature."""
    aggregates = {
        f"{stat}_{name}": f"{stat}({name})"
        for name in FEATURES
        for stat in ("avg", "stddev_samp", "min", "max")
    }
    class_stats = compute_large_group_medians(
        samples, ["class_id"], FEATURES, size="count(*)", **aggregates
    )
    stack_args = ", ".join(
        f"'{f}', size, avg_{f}, stddev_samp_{f}, min_{f}, {f}, max_{f}"
        for f in FEATURES
    )
    columns = "feature, sample_count, mean_value, std_value, min_value, median_value, max_value"
    return class_stats.selectExpr(
        "class_id", f"stack({len(FEATURES)}, {stack_args}) AS ({columns})"
    )
