"""Build the training table by sampling a feature image at the label points."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.errors import MissingInputError
from landloom.functions.spectral import FEATURES
from landloom.operators.raster.sampling import (
    COVERAGE_AGGREGATES,
    IS_COMPLETE_SAMPLE,
    sample_image,
    select_training_rows,
)
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import materialize_measured, release
from landloom.sources.tables import TRAINING_SAMPLES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SamplingReport:
    loaded: int
    sampled: int
    written: int
    dropped: int
    nulls_per_feature: dict[str, int]
    # Keyed by class name. Rows whose class is not in the scheme are counted under None.
    written_per_class: dict[str | None, int]


def write_training_samples(
    points: DataFrame,
    image: DataFrame,
    target: Namespace,
    settings: LandUseSettings = DEFAULTS,
) -> SamplingReport:
    """Overwrite the training table with the points that have all ten features.

    Dropped points are counted in the report, but no replacements are sampled.
    """
    classes_by_metric = {
        f"class_{i}": land_class for i, land_class in enumerate(settings.scheme.classes)
    }
    sampled, metrics = materialize_measured(
        sample_image(points, image, settings.grid),
        **COVERAGE_AGGREGATES,
        **{
            name: f"count_if({IS_COMPLETE_SAMPLE} AND class_id = {land_class.class_id})"
            for name, land_class in classes_by_metric.items()
        },
    )
    if not metrics["loaded"]:
        raise MissingInputError(
            "There are no label points; run the 'labels' stage first."
        )
    target.replace(TRAINING_SAMPLES, select_training_rows(sampled))
    release(sampled)
    class_counts = {
        land_class.name: metrics[name] for name, land_class in classes_by_metric.items()
    }
    report = SamplingReport(
        loaded=metrics["loaded"],
        sampled=metrics["sampled"],
        written=metrics["written"],
        dropped=metrics["dropped"],
        nulls_per_feature={feature: metrics[f"null_{feature}"] for feature in FEATURES},
        written_per_class=class_counts
        | {None: metrics["written"] - sum(class_counts.values())},
    )
    log.info(
        "%d points loaded, %d sampled, %d written",
        report.loaded,
        report.sampled,
        report.written,
    )
    log.info(
        "%d points dropped for missing features: %s",
        report.dropped,
        report.nulls_per_feature,
    )
    log.info("Training rows per class: %s", report.written_per_class)
    return report
