"""Run a full, in-place refresh of the label and training tables."""

from __future__ import annotations

from landloom.operators.raster.sampling import build_image_at_points
from landloom.plans.features import SamplingReport, write_training_samples
from landloom.plans.labels import LabelReport, write_label_points
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace
from landloom.sources.tables import LABEL_POINTS, MAP_FEATURES, SCENE_PIXELS, SCENES


def refresh_tables(
    source: Namespace, target: Namespace, settings: LandUseSettings = DEFAULTS
) -> tuple[LabelReport, SamplingReport]:
    """Overwrite the label table with newly sampled points, then rebuild the training table from the saved points.

    A missing input column or an empty label sample raises before anything is overwritten. Any later failure
    leaves the table being written unchanged, so the refresh can be retried without cleanup.
    """
    features, scenes, pixels = map(source.read, (MAP_FEATURES, SCENES, SCENE_PIXELS))
    label_report = write_label_points(features, target, settings, allow_empty=False)
    points = target.read_back(LABEL_POINTS)
    image = build_image_at_points(points, scenes, pixels, settings)
    return label_report, write_training_samples(points, image, target, settings)
