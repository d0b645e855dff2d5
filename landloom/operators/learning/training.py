"""Training for the land-use random forest."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.land_classes import ClassScheme
from landloom.functions.spectral import FEATURES
from landloom.operators.deep_forest import (
    BinnedRows,
    DeepForest,
    binned_rows,
    fit_deep_forest,
)
from landloom.operators.learning.scoring import Classifier
from landloom.settings import LandUseSettings
from landloom.sources.scratch import materialize_measured

# Number of tree groups trained in parallel.
GROVES = 8


def build_forest_estimator(settings: LandUseSettings) -> RandomForestClassifier:
    """Build an MLlib estimator from the settings.

    The parameters do not depend on the data, and limit neither leaf size nor leaf count.
    """
    return RandomForestClassifier(
        numTrees=settings.tree_count,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        bootstrap=True,
        subsamplingRate=settings.bag_fraction,
        featureSubsetStrategy=str(settings.features_per_split),
        seed=settings.seed,
    )


def binned_samples(
    samples: DataFrame,
    settings: LandUseSettings,
    class_counts: Mapping[int, int] | None = None,
) -> AbstractContextManager[BinnedRows]:
    """Bin the samples once for reuse across multiple :func:`fit_forest` calls."""
    return binned_rows(samples, FEATURES, settings.max_bins, class_counts)


def fit_forest(
    samples: DataFrame | BinnedRows,
    settings: LandUseSettings,
    class_counts: Mapping[int, int] | None = None,
) -> DeepForest:
    """Fit a forest on all samples to predict ``class_id`` from the ten features."""
    return fit_deep_forest(
        samples, FEATURES, build_forest_estimator(settings), class_counts, GROVES
    )


def materialize_training_samples(
    samples: DataFrame, fit_filter: str, scheme: ClassScheme
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize the samples and, in the same pass, count the rows matching ``fit_filter`` per class."""
    count_exprs = {
        f"class_{i}": f"count_if({fit_filter} AND class_id = {class_id})"
        for i, class_id in enumerate(scheme.ids)
    }
    materialized, stats = materialize_measured(samples, **count_exprs)
    return materialized, {
        class_id: stats[name] for class_id, name in zip(scheme.ids, count_exprs)
    }


def with_fitted_prediction(
    rows: DataFrame, forest: DeepForest, scheme: ClassScheme, name: str
) -> DataFrame:
    """Add the fitted forest's majority-vote prediction, used to validate the exported model.

    Rows are binned as in training and traverse the trees by bin, so no exported thresholds or stored nodes are used.
    """
    binned = rows.select(F.struct(*rows.columns).alias("_row"), *forest.bins())
    return (
        Classifier(forest.binned_trees(), scheme)
        .classify(binned)
        .selectExpr("_row.*", f"classification AS {name}")
    )
