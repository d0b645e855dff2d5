"""Ingest raw map features into a spatially sorted polygon store, quarantining invalid polygons."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import geometry
from landloom.settings import Box
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import materialize_measured, release
from landloom.sources.tables import MAP_FEATURES, POLYGON_QUARANTINE, POLYGON_STORE

log = logging.getLogger(__name__)

# Height of a latitude band in degrees. Polygons are sorted by band, then from west to east.
BAND_DEGREES = 0.25


@dataclass(frozen=True)
class IngestReport:
    stored: int
    quarantined: dict[str, int]


def ingest_polygons(features: DataFrame, target: Namespace) -> IngestReport:
    """Validate polygons and overwrite the polygon store and quarantine tables.

    Well-formed polygons are stored with their bounding boxes; the rest are quarantined with their validation error.
    Rows are neither deduplicated nor repaired.
    """
    polygons = features.filter("feature_type = 'multipolygons'").withColumn(
        "fault", geometry.validation_error("geometry")
    )
    box = F.when(F.isnull("fault"), geometry.bounds("geometry"))
    validated, metrics = materialize_measured(
        polygons.withColumn("box", box).select(*MAP_FEATURES.columns, "fault", "box.*"),
        stored="count_if(fault IS NULL)",
        **{
            error: f"count_if(fault = '{error}')"
            for error in geometry.VALIDATION_ERRORS
        },
    )
    sorted_polygons = validated.filter("fault IS NULL").orderBy(
        F.floor(F.col("south") / BAND_DEGREES), "west"
    )
    target.replace_all(
        (POLYGON_STORE, sorted_polygons),
        (POLYGON_QUARANTINE, validated.filter("fault IS NOT NULL")),
    )
    release(validated)
    report = IngestReport(
        metrics["stored"],
        {error: metrics[error] for error in geometry.VALIDATION_ERRORS},
    )
    log.info("%d polygons stored; quarantined: %s", report.stored, report.quarantined)
    return report


def read_stored_polygons(store: Namespace, box: Box) -> DataFrame:
    """Read polygons whose bounding box overlaps ``box`` as map features. Predicate pushdown skips other row groups."""
    overlaps_lon = (F.col("west") <= box.east) & (F.col("east") >= box.west)
    overlaps_lat = (F.col("south") <= box.north) & (F.col("north") >= box.south)
    return (
        store.read(POLYGON_STORE)
        .filter(overlaps_lon & overlaps_lat)
        .select(*MAP_FEATURES.columns)
    )
