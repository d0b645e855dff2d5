"""Incremental tables for the scene pixel stream. Scenes may arrive months late or be split across batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.grid import pack_cell
from landloom.functions.spectral import BANDS
from landloom.operators.learning.scoring import Classifier, classify_image
from landloom.operators.raster.composites import (
    get_complete_clear_observations,
    build_median_composite,
    newest_views,
)
from landloom.operators.raster.sampling import CELL_KEYS
from landloom.operators.raster.scenes import (
    get_archive_observations,
    clear_observations,
    clip,
    with_features,
)
from landloom.operators.relational import summarize
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import cached
from landloom.sources.tables import Table
from landloom.streaming.sinks import IncrementalTable, ShardedTable

# Tables keyed by cell have one shard per block of 2^10 x 2^10 cells, so a scene affects only the shards it overlaps.
SHEET_SHIFT = 10

_CELL_COLUMNS = {"px": "int", "py": "int"}
CLEAR_MOSAIC = Table(
    "clear_mosaic",
    {
        **_CELL_COLUMNS,
        "scene_id": "bigint",
        "acquired": "date",
        **dict.fromkeys(BANDS, "double"),
    },
)
CLEAR_OBSERVATIONS = Table(
    "clear_observations", {**_CELL_COLUMNS, **dict.fromkeys(BANDS, "int")}
)
LIVE_LAND_USE = Table(
    "live_land_use",
    {**_CELL_COLUMNS, "clear_count": "bigint", "ndvi": "double", "class_id": "bigint"},
)
SCENE_LAND_USE = Table(
    "scene_land_use",
    {
        "scene_id": "bigint",
        "class_id": "bigint",
        "acquired": "date",
        "pixel_count": "bigint",
        "share": "double",
    },
)


def _spatial_shard() -> Column:
    return pack_cell(f"(px >> {SHEET_SHIFT})", f"(py >> {SHEET_SHIFT})")


class ClearMosaic(IncrementalTable):
    """Each cell's latest cloud-free observation with all six bands."""

    def __init__(
        self, target: Namespace, scenes: DataFrame, settings: LandUseSettings = DEFAULTS
    ):
        super().__init__(ShardedTable(target, CLEAR_MOSAIC, _spatial_shard()))
        self.scenes, self.settings = scenes, settings

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        observations_df = get_complete_clear_observations(
            get_archive_observations(self.scenes, batch_df, self.settings)
        )
        self.output.combine(
            batch_id, newest_views(observations_df), CELL_KEYS, newest_views
        )


class LiveLandUse(IncrementalTable):
    """Composite NDVI and class per cell, recomputed from the cell's full history when new observations arrive."""

    def __init__(
        self,
        target: Namespace,
        scenes: DataFrame,
        classifier: Classifier,
        settings: LandUseSettings = DEFAULTS,
    ):
        super().__init__(ShardedTable(target, LIVE_LAND_USE, _spatial_shard()))
        self.journal = ShardedTable(self.state, CLEAR_OBSERVATIONS, _spatial_shard())
        self.scenes = scenes
        self.classifier = classifier
        self.settings = settings

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        observations_df = clip(
            clear_observations(self.scenes, batch_df, self.settings), self.settings
        )
        with cached(observations_df.select(*CELL_KEYS, *BANDS)) as incoming_df:
            affected_cells_df = incoming_df.select(*CELL_KEYS).distinct()
            features_df = with_features(
                build_median_composite(
                    self.journal.earlier(batch_id, affected_cells_df).unionByName(
                        incoming_df
                    )
                )
            )
            classified_df = self.classifier.classify(features_df).withColumnRenamed(
                "classification", "class_id"
            )
            self.output.replace(batch_id, affected_cells_df, classified_df)
            self.journal.append(batch_id, incoming_df)


class SceneLandUse(IncrementalTable):
    """Count and share of each scene's cloud-free pixels by predicted class."""

    def __init__(
        self,
        target: Namespace,
        scenes: DataFrame,
        classifier: Classifier,
        settings: LandUseSettings = DEFAULTS,
    ):
        month_shard = F.expr("bigint(year(acquired) * 100 + month(acquired))")
        super().__init__(ShardedTable(target, SCENE_LAND_USE, month_shard))
        self.scenes = scenes
        self.classifier = classifier
        self.settings = settings

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        observations_df = clip(
            clear_observations(self.scenes, batch_df, self.settings), self.settings
        )
        classified_df = classify_image(
            with_features(observations_df), self.classifier
        ).selectExpr("*", "1L AS pixel_count")
        self.output.combine(
            batch_id,
            _aggregate_scene_counts(classified_df),
            ["scene_id", "acquired"],
            _aggregate_scene_counts,
        )


def _aggregate_scene_counts(counts: DataFrame) -> DataFrame:
    totals_df = summarize(
        counts, ["scene_id", "class_id", "acquired"], pixel_count="sum(pixel_count)"
    )
    return totals_df.selectExpr(
        "*", "pixel_count / sum(pixel_count) OVER (PARTITION BY scene_id) AS share"
    )
