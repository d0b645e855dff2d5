"""Build the label table from tagged map polygons."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.errors import MissingInputError
from landloom.operators.vector.labels import (
    audit_quota,
    sample_label_points,
    select_label_candidates,
)
from landloom.operators.vector.polygons import (
    classed_polygons,
    filter_by_extent_overlap,
)
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace
from landloom.sources.tables import LABEL_POINTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelReport:
    points_per_class: dict[str, int]
    total_points: int
    off_quota: list[str]


def write_label_points(
    features: DataFrame,
    target: Namespace,
    settings: LandUseSettings = DEFAULTS,
    allow_empty: bool = True,
) -> LabelReport:
    """Overwrite the label table with points sampled using the configured area of interest, quota and seed."""
    candidates = select_label_candidates(
        classed_polygons(
            filter_by_extent_overlap(features, settings.aoi), settings.scheme
        ),
        settings.aoi,
    )
    if not allow_empty and candidates.isEmpty():
        raise MissingInputError(
            "No polygon in the area of interest gives a label point."
        )
    target.create()
    points = target.replace(
        LABEL_POINTS,
        sample_label_points(candidates, settings.quota, settings.seed, settings.scheme),
    )

    audit_rows = audit_quota(points, settings.quota, settings.scheme).collect()
    report = LabelReport(
        points_per_class={row.class_name: row.point_count for row in audit_rows},
        total_points=audit_rows[0].total_points,
        off_quota=[row.class_name for row in audit_rows if row.off_quota],
    )
    log.info("%d label points: %s", report.total_points, report.points_per_class)
    for name in report.off_quota:
        log.warning(
            "Class %s has only %d of its %d points",
            name,
            report.points_per_class[name],
            settings.quota,
        )
    return report
