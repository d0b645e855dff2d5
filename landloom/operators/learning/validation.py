"""Cross-validation, hyperparameter tuning and holdout evaluation for random forests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from landloom.concurrency import run_concurrently
from landloom.functions.literals import double
from landloom.functions.spectral import FEATURES
from landloom.operators.deep_forest import BinnedRows
from landloom.operators.learning.evaluation import compute_accuracy_metrics
from landloom.operators.learning.samples import (
    FOLD_COUNT,
    TEST,
    TRAIN,
    split_by_square,
    with_spatial_fold,
)
from landloom.operators.learning.scoring import Classifier
from landloom.operators.learning.training import (
    binned_samples,
    fit_forest,
    materialize_training_samples,
)
from landloom.settings import LandUseSettings
from landloom.sources.namespace import create_literal_df
from landloom.sources.scratch import materialize_measured

# Each fit holds its split statistics in memory in every task, so only a few run concurrently.
CONCURRENT_FITS = 3

FOLD_SCHEMA = "fold int, train_count long, test_count long, correct_count long, overall_accuracy double, kappa double"
TUNING_SCHEMA = (
    "tree_count int, max_depth int, fit_count long, validation_count long, validation_accuracy double,"
    " is_best boolean, test_accuracy double"
)


def cross_validate(samples: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Return accuracy metrics for each spatial fold, using a forest fitted on all other folds."""
    spark = samples.sparkSession
    fold_samples, fold_sizes = materialize_measured(
        with_spatial_fold(samples).select("fold", "class_id", *FEATURES),
        **{f"fold_{fold}": f"count_if(fold = {fold})" for fold in range(FOLD_COUNT)},
    )

    def evaluate_fold(fold: int) -> tuple:
        test_count = fold_sizes[f"fold_{fold}"]
        train_count = sum(fold_sizes.values()) - test_count
        if not (train_count and test_count):
            return fold, train_count, test_count, None, None, None
        classifier = _fit_classifier(fold_samples.filter(f"fold != {fold}"), settings)
        metrics = compute_accuracy_metrics(
            classifier.classify(fold_samples.filter(f"fold = {fold}")),
            [],
            settings.scheme,
        ).first()
        return (
            fold,
            train_count,
            test_count,
            metrics.correct_count,
            metrics.overall_accuracy,
            metrics.kappa,
        )

    scores = run_concurrently(
        spark,
        [partial(evaluate_fold, fold) for fold in range(FOLD_COUNT)],
        CONCURRENT_FITS,
    )
    return create_literal_df(spark, scores, FOLD_SCHEMA)


def tune_forest(
    samples: DataFrame,
    settings: LandUseSettings,
    tree_counts: Sequence[int] = (25, 100),
    max_depths: Sequence[int] = (4, 8, 12),
    fit_fraction: float = 0.55,
) -> DataFrame:
    """Grid search tree count and depth on a validation set, and score only the best model on the test set.

    The train split is divided at ``fit_fraction`` into fit and validation rows, and a forest is fitted on all the fit
    rows for each parameter combination. Ties are broken by fewest trees, then lowest depth.
    """
    spark = samples.sparkSession
    fit_filter = f"{TRAIN} AND random_value < {double(fit_fraction)}"
    validation_filter = f"{TRAIN} AND NOT ({fit_filter})"
    projected = samples.select("split", "random_value", "class_id", *FEATURES)
    samples, class_counts = materialize_training_samples(
        projected, fit_filter, settings.scheme
    )

    def evaluate(classifier: Classifier, condition: str) -> tuple[int, float | None]:
        classified = classifier.classify(samples.filter(condition))
        return tuple(
            classified.selectExpr(
                "count(*)", "avg(int(classification <=> class_id))"
            ).first()
        )

    def run_trial(
        binned: BinnedRows, tree_count: int, max_depth: int
    ) -> tuple[Classifier, int, float | None]:
        classifier = _fit_classifier(
            binned, replace(settings, tree_count=tree_count, max_depth=max_depth)
        )
        return classifier, *evaluate(classifier, validation_filter)

    param_grid = sorted(
        {
            (tree_count, max_depth)
            for tree_count in tree_counts
            for max_depth in max_depths
        }
    )
    with binned_samples(samples.filter(fit_filter), settings, class_counts) as binned:
        jobs = [partial(run_trial, binned, *params) for params in param_grid]
        trials = dict(zip(param_grid, run_concurrently(spark, jobs, CONCURRENT_FITS)))
    best_params = max(param_grid, key=lambda params: trials[params][2] or 0)
    test_scores = {best_params: evaluate(trials[best_params][0], TEST)[1]}
    rows = [
        (
            *params,
            sum(class_counts.values()),
            *trials[params][1:],
            params == best_params,
            test_scores.get(params),
        )
        for params in param_grid
    ]
    return create_literal_df(spark, rows, TUNING_SCHEMA)


def train_and_classify_cells(cells: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Fit a forest on the cells in train squares that have a ``label_class_id``, then classify all cells.

    Cells must have all features. If there are no training cells, ``class_id`` is null for every row.
    """
    split_cells = split_by_square(cells, "label_class_id", settings).withColumnRenamed(
        "label_class_id", "class_id"
    )
    split_cells, class_counts = materialize_training_samples(
        split_cells, TRAIN, settings.scheme
    )
    output_columns = ["px", "py", "class_id AS label_class_id", "split"]
    if not any(class_counts.values()):
        return split_cells.selectExpr(*output_columns, "bigint(NULL) AS class_id")
    classifier = _fit_classifier(split_cells.filter(TRAIN), settings, class_counts)
    return classifier.classify(split_cells).selectExpr(
        *output_columns, "classification AS class_id"
    )


def _fit_classifier(
    samples: DataFrame | BinnedRows,
    settings: LandUseSettings,
    class_counts: Mapping[int, int] | None = None,
) -> Classifier:
    forest = fit_forest(samples, settings, class_counts)
    return Classifier(
        forest.export(forest.nodes.sparkSession, settings.model_version),
        settings.scheme,
    )
