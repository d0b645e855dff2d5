"""Shared query inputs, derived from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.operators.air.latest import get_latest_for_country, pm25_sites
from landloom.operators.learning.samples import split_by_id, prepare_samples
from landloom.operators.learning.scoring import Classifier, classify_image
from landloom.operators.raster.composites import build_feature_image
from landloom.operators.raster.scenes import clear_observations, clip
from landloom.operators.vector.areas import filter_valid_areas
from landloom.operators.vector.polygons import (
    classed_polygons,
    filter_by_extent_overlap,
)
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources import tables
from landloom.sources.namespace import Namespace


class Inputs:
    """Lazy views of the tables in ``data_dir``, configured by ``settings``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
    ):
        self.source = Namespace(spark, data_dir)
        self.models = Namespace(spark, settings.model_dir or data_dir)
        self.settings = settings

    def readings(self) -> DataFrame:
        return self.source.read(tables.AIR_READINGS)

    def pm25_sites(self, country: str) -> DataFrame:
        return pm25_sites(get_latest_for_country(self.readings(), country))

    def features(self) -> DataFrame:
        return self.source.read(tables.MAP_FEATURES)

    def classed_polygons(self) -> DataFrame:
        return classed_polygons(self.features(), self.settings.scheme)

    def features_near_aoi(self) -> DataFrame:
        """Return features whose extent overlaps the area of interest, as a prefilter before more expensive checks."""
        return filter_by_extent_overlap(self.features(), self.settings.aoi)

    def classed_polygons_near_aoi(self) -> DataFrame:
        return classed_polygons(self.features_near_aoi(), self.settings.scheme)

    def areas(self) -> DataFrame:
        return filter_valid_areas(self.source.read(tables.STUDY_AREAS))

    def zones(self) -> DataFrame:
        return self.source.read(tables.ZONE_OUTLINES)

    def field_points(self) -> DataFrame:
        return self.source.read(tables.SURVEY_POINTS)

    def scenes(self) -> DataFrame:
        return self.source.read(tables.SCENES)

    def pixels(self) -> DataFrame:
        return self.source.read(tables.SCENE_PIXELS)

    def clear_observations(self) -> DataFrame:
        return clear_observations(self.scenes(), self.pixels(), self.settings)

    def feature_image(self) -> DataFrame:
        return build_feature_image(self.scenes(), self.pixels(), self.settings)

    def split_samples(self) -> DataFrame:
        return split_by_id(
            prepare_samples(
                self.source.read(tables.BAND_SAMPLES), self.settings.scheme
            ),
            self.settings,
        )

    def classifier(self, version: str | None = None) -> Classifier:
        version = self.settings.model_version if version is None else version
        return Classifier.load(self.models, version, self.settings.scheme)

    def land_use(self) -> DataFrame:
        """Return the classified map as ``(px, py, class_id)``, read from ``settings.map_dir`` or computed if unset."""
        if self.settings.map_dir:
            cells = clip(
                Namespace(self.source.spark, self.settings.map_dir).read(
                    tables.LAND_USE_LAYER
                ),
                self.settings,
            )
        else:
            cells = classify_image(self.feature_image(), self.classifier())
        return cells.select("px", "py", "class_id")


def resolve_output_namespace(spark: SparkSession, output_dir: str | None) -> Namespace:
    """Return the namespace at ``output_dir``, or a temporary namespace if no directory is given."""
    return Namespace(spark, output_dir) if output_dir else Namespace.temporary(spark)
