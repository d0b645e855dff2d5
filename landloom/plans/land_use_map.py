"""Build the land-use map layers from a feature image and a saved random forest."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from landloom.concurrency import run_concurrently
from landloom.operators.learning.scoring import Classifier, classify_image
from landloom.operators.raster.composites import to_true_color
from landloom.operators.raster.tiles import build_class_pyramid, build_color_pyramid
from landloom.operators.vector.labels import build_point_markers
from landloom.plans.map_frame import build_land_use_legend, build_map_view
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace
from landloom.sources.tables import (
    LAND_USE_LAYER,
    LAND_USE_LEGEND,
    LAND_USE_VIEW,
    SAMPLE_MARKERS,
    TRUE_COLOR_LAYER,
)
from landloom.sources.tile_store import LAND_USE_TILES, TRUE_COLOR_TILES, write_tiles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MapReport:
    cell_count: int
    point_count: int


def write_land_use_map(
    image: DataFrame,
    points: DataFrame,
    classifier: Classifier,
    target: Namespace,
    settings: LandUseSettings = DEFAULTS,
) -> MapReport:
    """Overwrite the classified, true-colour and point layers, the legend and the map view.

    ``image`` feeds two layers, so read it from a table to avoid recomputing the composite.
    """
    scheme = settings.scheme
    class_columns = {
        "class_name": scheme.name("class_id"),
        "color": scheme.color("class_id"),
    }
    row_counts = target.replace_all(
        (LAND_USE_LAYER, classify_image(image, classifier).withColumns(class_columns)),
        (TRUE_COLOR_LAYER, to_true_color(image, settings.stretch)),
        (SAMPLE_MARKERS, build_point_markers(points, scheme)),
        (LAND_USE_LEGEND, build_land_use_legend(target.spark, scheme)),
        (LAND_USE_VIEW, build_map_view(target.spark, settings.aoi)),
    )
    report = MapReport(
        cell_count=row_counts[LAND_USE_LAYER.name],
        point_count=row_counts[SAMPLE_MARKERS.name],
    )
    log.info(
        "Mapped %d cells, with %d label points on top",
        report.cell_count,
        report.point_count,
    )
    return report


def write_pyramids(target: Namespace, settings: LandUseSettings = DEFAULTS) -> None:
    """Rebuild and overwrite both tile pyramids from the classified and true-colour layers in ``target``."""
    pyramids = [
        (
            LAND_USE_TILES,
            build_class_pyramid(
                target.read(LAND_USE_LAYER), settings.grid, settings.scheme
            ),
        ),
        (
            TRUE_COLOR_TILES,
            build_color_pyramid(target.read(TRUE_COLOR_LAYER), settings.grid),
        ),
    ]
    run_concurrently(
        target.spark, [partial(write_tiles, target, *pyramid) for pyramid in pyramids]
    )
