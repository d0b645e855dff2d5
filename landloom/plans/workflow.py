"""Orchestrate the land-use stages (labels, features, train and map), each reading persisted upstream output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.errors import MissingInputError
from landloom.operators.learning.scoring import Classifier
from landloom.operators.raster.composites import build_feature_image
from landloom.plans.features import SamplingReport, write_training_samples
from landloom.plans.labels import LabelReport, write_label_points
from landloom.plans.land_use_map import MapReport, write_land_use_map, write_pyramids
from landloom.plans.train import TrainingReport, train_model
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources import files, model_store, tables
from landloom.sources.namespace import Namespace

log = logging.getLogger(__name__)

STAGES = ("labels", "features", "train", "map")

Report = LabelReport | SamplingReport | TrainingReport | MapReport


@dataclass(frozen=True)
class Workflow:
    """Reads map features and imagery from ``source``, and writes stage outputs and progress to ``target``.

    Models are also saved to ``target`` unless ``settings.model_dir`` is set. If ``tiles`` is true, the map stage
    also writes the classified and true-colour layers as tile pyramids.
    """

    source: Namespace
    target: Namespace
    settings: LandUseSettings = DEFAULTS
    tiles: bool = False

    def run(self) -> dict[str, Report]:
        """Resume an interrupted run with the same settings, or run all stages if there is nothing to resume."""
        self.source.verify(tables.MAP_FEATURES, tables.SCENES, tables.SCENE_PIXELS)
        finished = self.finished_stages()
        start_index = next(
            (index for index, stage in enumerate(STAGES) if stage not in finished), 0
        )
        return {stage: self.run_stage(stage) for stage in STAGES[start_index:]}

    def run_without_training(self) -> dict[str, Report]:
        """Run every stage except training, using a previously saved model."""
        model_store.load_version(self._models, self.settings.model_version)
        return {stage: self.run_stage(stage) for stage in STAGES if stage != "train"}

    def run_stage(self, stage: str) -> Report:
        """Run one stage and invalidate downstream stages, since their input has changed."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        finished_upstream = [
            name
            for name in self.finished_stages()
            if STAGES.index(name) < STAGES.index(stage)
        ]
        self._record(finished_upstream)
        log.info("Running stage %r", stage)
        report = {
            "labels": self._labels,
            "features": self._features,
            "train": self._train,
            "map": self._map,
        }[stage]()
        self._record([*finished_upstream, stage])
        return report

    def finished_stages(self) -> list[str]:
        """Return the stages that completed with the current source and settings."""
        progress = files.read_json(self.target.spark, self._progress_path)
        return progress["finished"] if progress.get("recipe") == self._recipe else []

    @property
    def _models(self) -> Namespace:
        return Namespace(self.target.spark, self.settings.model_dir or self.target.root)

    @property
    def _recipe(self) -> str:
        return f"{self.source.root} {self.settings}"

    @property
    def _progress_path(self) -> str:
        return f"{self.target.root}/_progress.json"

    def _record(self, finished: list[str]) -> None:
        files.write_json(
            self.target.spark,
            self._progress_path,
            {"recipe": self._recipe, "finished": finished},
        )

    def _stored(self, table: tables.Table, made_by: str) -> DataFrame:
        if self.target.has(table) and not (df := self.target.read(table)).isEmpty():
            return df
        raise MissingInputError(
            f"Table {table.name} is missing or empty; run the {made_by!r} stage first."
        )

    def _labels(self) -> LabelReport:
        return write_label_points(
            self.source.read(tables.MAP_FEATURES), self.target, self.settings
        )

    def _features(self) -> SamplingReport:
        points = self._stored(tables.LABEL_POINTS, made_by="labels")
        scenes = self.source.read(tables.SCENES)
        pixels = self.source.read(tables.SCENE_PIXELS)
        # The map stage classifies this same table, so imagery arriving between stages cannot cause training-serving skew.
        image = self.target.replace(
            tables.FEATURE_IMAGE, build_feature_image(scenes, pixels, self.settings)
        )
        return write_training_samples(points, image, self.target, self.settings)

    def _train(self) -> TrainingReport:
        return train_model(
            self._stored(tables.TRAINING_SAMPLES, made_by="features"),
            self._models,
            self.settings,
        )

    def _map(self) -> MapReport:
        classifier = Classifier.load(
            self._models, self.settings.model_version, self.settings.scheme
        )
        image = self._stored(tables.FEATURE_IMAGE, made_by="features")
        points = self._stored(tables.LABEL_POINTS, made_by="labels")
        report = write_land_use_map(
            image, points, classifier, self.target, self.settings
        )
        if self.tiles:
            write_pyramids(self.target, self.settings)
        return report
