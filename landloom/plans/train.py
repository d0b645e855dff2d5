"""Train a random forest on labelled spectra, save the model and log the run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from landloom.errors import MissingInputError
from landloom.functions.spectral import FEATURES
from landloom.operators.learning.evaluation import build_run_record
from landloom.operators.learning.samples import TRAIN, split_by_id, prepare_samples
from landloom.operators.learning.scoring import Classifier
from landloom.operators.learning.training import (
    fit_forest,
    materialize_training_samples,
)
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources import model_store, scratch
from landloom.sources.namespace import Namespace, create_literal_df
from landloom.sources.tables import MODEL_RUNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One row of the run log."""

    model_version: str
    trained_at: datetime
    train_count: int
    test_count: int
    overall_accuracy: float | None
    kappa: float | None
    confusion_matrix_json: str
    variable_importance_json: str | None


@dataclass(frozen=True)
class TrainingReport:
    run: Run
    tree_count: int
    importance: dict[str, float]


def train_model(
    spectra: DataFrame, store: Namespace, settings: LandUseSettings = DEFAULTS
) -> TrainingReport:
    """Fit a random forest on the training split, save it under its model version, and log its test metrics.

    Retraining a version overwrites its trees and appends a new run. Metrics are computed on the reloaded model,
    so they describe the same trees that are used to generate maps.
    """
    version = settings.model_version
    scheme = settings.scheme
    split_samples = split_by_id(prepare_samples(spectra, scheme), settings).select(
        "split", "class_id", *FEATURES
    )
    samples, class_counts = materialize_training_samples(split_samples, TRAIN, scheme)
    if not any(class_counts.values()):
        raise MissingInputError(
            "There are no usable train samples; run the 'features' stage first."
        )
    forest = fit_forest(samples.filter(TRAIN), settings, class_counts)
    tree_count = model_store.save_version(
        store, forest.export(store.spark, version), version
    )
    importance = forest.ranked_importance()
    log.info(
        "Stored %d trees as %r. Features by importance: %s",
        tree_count,
        version,
        importance,
    )
    run = log_run(
        samples,
        Classifier.load(store, version, scheme),
        version,
        store,
        importance=importance,
    )
    scratch.release(samples)
    return TrainingReport(run, tree_count, importance)


def log_run(
    samples: DataFrame,
    classifier: Classifier,
    version: str,
    store: Namespace,
    trained_at: datetime | None = None,
    importance: Mapping[str, float] | None = None,
) -> Run:
    """Evaluate a classifier on the test split and append one row to the run log. ``trained_at`` defaults to now."""
    run_df = build_run_record(
        samples,
        classifier,
        version,
        trained_at or datetime.now(timezone.utc),
        importance,
    )
    [record] = run_df.toArrow().to_pylist()
    store.append(
        MODEL_RUNS,
        create_literal_df(store.spark, [tuple(record.values())], MODEL_RUNS.schema),
    )
    run = Run(**record)
    log.info("%s", run)
    return run
