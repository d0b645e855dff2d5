"""Queries that train, store and evaluate classifiers.

Queries that write output never modify the input directory. If the output directory has no model store or run log, it
is initialized with a copy from the input directory.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landloom.concurrency import run_concurrently
from landloom.operators.learning import (
    evaluation,
    registry,
    samples,
    training,
    validation,
)
from landloom.operators.learning.samples import TEST, TRAIN
from landloom.operators.learning.scoring import Classifier, with_vote_counts
from landloom.plans.train import log_run, train_model
from landloom.queries.inputs import Inputs, resolve_output_namespace
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources import model_store
from landloom.sources.namespace import Namespace, create_literal_df
from landloom.sources.tables import BAND_SAMPLES, FOREST_NODES, MODEL_RUNS

log = logging.getLogger(__name__)

# (source_version, target_version) pairs: each source forest is saved under the target version.
DEFAULT_SAVES = (("rf_v2", "rf_v1"), ("01", "001"))
DEFAULT_EVALUATION_TIME = datetime(2024, 2, 1, tzinfo=timezone.utc)


def train_test_split(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Split valid samples into train and test sets using a seeded random value that depends only on the point id."""
    split_df = Inputs(spark, data_dir, settings).split_samples()
    log.info("%d samples: %d train, %d test", *samples.count_by_split(split_df).first())
    return split_df.select("point_id", "class_id", "random_value", "split")


def split_counts(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Count samples per class and split. Without stratification, rare classes may be underrepresented in a split."""
    return samples.count_by_split(
        Inputs(spark, data_dir, settings).split_samples(), ["class_id"]
    )


def class_spectral_profiles(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute the spectral signature of each class to show which features separate the classes."""
    return samples.compute_spectral_profiles(
        Inputs(spark, data_dir, settings).split_samples()
    )


def train_land_use_model(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a random forest, save it under the configured version, log the run, and return a summary."""
    source = Namespace(spark, data_dir)
    store = resolve_output_namespace(spark, output_dir)
    band_samples = source.read(BAND_SAMPLES)
    run_concurrently(
        spark,
        [
            partial(_copy_models, source, store),
            partial(_copy_model_runs, source, store),
        ],
    )
    report = train_model(band_samples, store, settings)
    return create_literal_df(
        spark, [astuple(report.run)], MODEL_RUNS.schema
    ).selectExpr(
        "model_version",
        "train_count",
        "test_count",
        f"{report.tree_count}L AS tree_count",
        "overall_accuracy",
        "kappa",
        "confusion_matrix_json",
        "variable_importance_json",
    )


def save_model_version(
    spark: SparkSession,
    data_dir: str,
    saves: Sequence[tuple[str, str]] = DEFAULT_SAVES,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy stored forests to other versions and return the model store. Invalid saves are logged and skipped."""
    store = resolve_output_namespace(spark, output_dir)
    _copy_models(Namespace(spark, data_dir), store)
    for src_version, dst_version in saves:
        try:
            tree_count = model_store.save_version(
                store, model_store.read_version_nodes(store, src_version), dst_version
            )
            log.info("Saved %d trees as %r", tree_count, dst_version)
        except ValueError as error:
            log.warning("%s", error)
    return store.read(FOREST_NODES)


def load_model_version(
    spark: SparkSession, data_dir: str, model_version: str = DEFAULTS.model_version
) -> DataFrame:
    """Load the nodes of a model version, sorted in tree order."""
    nodes = model_store.load_version(Namespace(spark, data_dir), model_version)
    return registry.sort_in_tree_order(nodes).drop("model_version")


def forest_integrity_audit(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Report each model version's invalid nodes and the votes it silently drops when scoring the samples."""
    inputs = Inputs(spark, data_dir, settings)
    return registry.audit_forests(
        inputs.models.read(FOREST_NODES), inputs.split_samples(), settings.scheme
    )


def classify_samples(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Classify all valid samples with the stored forest, including each prediction's vote count and share."""
    inputs = Inputs(spark, data_dir, settings)
    predictions = with_vote_counts(inputs.classifier().classify(inputs.split_samples()))
    return predictions.select(
        "point_id", "class_id", "classification", "votes", "vote_share"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute the stored forest's confusion matrix on the test set."""
    inputs = Inputs(spark, data_dir, settings)
    return evaluation.build_confusion_matrix(
        inputs.classifier().classify(inputs.split_samples().filter(TEST)),
        settings.scheme,
    )


def model_scorecard(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute accuracy and kappa for every model version on the same test set, ranked by accuracy."""
    inputs = Inputs(spark, data_dir, settings)
    nodes = inputs.models.read(FOREST_NODES)
    return evaluation.score_versions(
        inputs.split_samples().filter(TEST), nodes, settings.scheme
    )


def log_model_metrics(
    spark: SparkSession,
    data_dir: str,
    trained_at: datetime | None = DEFAULT_EVALUATION_TIME,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Log the stored forest's metrics and return the run log. If ``trained_at`` is None, use the current time."""
    inputs = Inputs(spark, data_dir, settings)
    store = resolve_output_namespace(spark, output_dir)
    _copy_model_runs(inputs.source, store)
    log_run(
        inputs.split_samples(),
        inputs.classifier(),
        settings.model_version,
        store,
        trained_at,
    )
    return store.read(MODEL_RUNS)


def latest_run_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked feature importances from the latest logged run of each model version."""
    return registry.get_latest_feature_importance(
        Namespace(spark, data_dir).read(MODEL_RUNS)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Fit a new forest and rank the ten features by importance."""
    forest = training.fit_forest(
        Inputs(spark, data_dir, settings).split_samples().filter(TRAIN), settings
    )
    ranked_features = [
        (*item, rank)
        for rank, item in enumerate(forest.ranked_importance().items(), start=1)
    ]
    return create_literal_df(
        spark, ranked_features, "feature string, importance double, importance_rank int"
    )


def reloaded_model_predictions(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Fit a new forest and return each sample's prediction before and after a save/load round trip."""
    split_df = Inputs(spark, data_dir, settings).split_samples()
    store = Namespace.temporary(spark)
    version = settings.model_version
    forest = training.fit_forest(split_df.filter(TRAIN), settings)
    model_store.save_version(store, forest.export(spark, version), version)
    predictions = (
        Classifier.load(store, version, settings.scheme)
        .classify(split_df)
        .drop("tally")
    )
    return training.with_fitted_prediction(
        predictions, forest, settings.scheme, "trained_class_id"
    ).selectExpr(
        "point_id",
        "class_id",
        "split",
        "trained_class_id",
        "classification AS reloaded_class_id",
    )


def fully_grown_forest(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a forest of fully grown trees, and return its nodes with their depth and training sample count."""
    train_df = Inputs(spark, data_dir, settings).split_samples().filter(TRAIN)
    train_df, class_counts = training.materialize_training_samples(
        train_df, TRAIN, settings.scheme
    )
    store = resolve_output_namespace(spark, output_dir)
    version = settings.model_version
    model_store.save_version(
        store,
        training.fit_forest(train_df, settings, class_counts).export(spark, version),
        version,
    )
    nodes = registry.with_support(
        model_store.read_version_nodes(store, version), train_df, settings.scheme
    )
    return nodes.drop("model_version").withColumnRenamed("support", "train_count")


def spatial_cross_validation(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Run spatial block cross-validation to estimate how well the forest generalizes to unseen locations."""
    return validation.cross_validate(
        Inputs(spark, data_dir, settings).split_samples(), settings
    )


def forest_tuning(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Tune tree count and depth on a validation set, and report the best model's test accuracy."""
    return validation.tune_forest(
        Inputs(spark, data_dir, settings).split_samples(), settings
    )


def _copy_models(source: Namespace, store: Namespace) -> None:
    if source.has(FOREST_NODES) and not store.has(FOREST_NODES):
        model_store.import_versions(store, source.read(FOREST_NODES))


def _copy_model_runs(source: Namespace, store: Namespace) -> None:
    if source.has(MODEL_RUNS) and not store.has(MODEL_RUNS):
        store.append(MODEL_RUNS, source.read(MODEL_RUNS))
