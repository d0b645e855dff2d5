"""Queries that build and analyse the classified land-use map.

To analyse a workflow's map, pass its output directory in the settings: as ``map_dir`` to read its saved layer,
or as ``model_dir`` to rerun classification with its trained random forest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.land_classes import (
    ANY_VALUE,
    WATER,
    ClassScheme,
    LandClass,
    TagRule,
)
from landloom.operators.learning import clustering, map_checks
from landloom.operators.learning.nearest import find_nearest_samples
from landloom.operators.learning.samples import TRAIN
from landloom.operators.learning.scoring import with_vote_counts
from landloom.operators.learning.validation import train_and_classify_cells
from landloom.operators.raster import patches, spreading, tiles, zonal
from landloom.operators.raster.composites import filter_complete_cells
from landloom.operators.raster.sampling import CELL_KEYS, with_grid_cell
from landloom.operators.raster.scenes import clip
from landloom.operators.relational import summarize
from landloom.plans.land_use_map import write_land_use_map
from landloom.plans.workflow import Workflow
from landloom.queries.inputs import Inputs, resolve_output_namespace
from landloom.settings import DEFAULTS, LandUseSettings, Stretch
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import materialize
from landloom.sources.tables import LABEL_POINTS, LAND_USE_LAYER, TRUE_COLOR_LAYER
from landloom.sources.tile_store import LAND_USE_TILES, TRUE_COLOR_TILES, write_tiles

DEFAULT_CHALLENGER = "rf_v2"
DEFAULT_TURNING_DAY = date(2023, 7, 1)

# Three coarse classes, with a false-colour stretch that renders vegetation in red.
COARSE_SETTINGS = LandUseSettings(
    scheme=ClassScheme(
        classes=[
            LandClass(10, "wet", "navy"),
            LandClass(20, "vegetated", "olive"),
            LandClass(30, "built", "gray"),
        ],
        rules=[
            TagRule(30, {"building": ANY_VALUE, "landuse": ["residential"]}),
            TagRule(10, {"natural": ["water"], "waterway": ANY_VALUE}),
            TagRule(20, {"landuse": ["farmland", "forest"], "leisure": ["pitch"]}),
        ],
    ),
    stretch=Stretch(red="b8", green="b4", blue="b3", black=0.02, white=0.45),
)


def land_use_map(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the area of interest with the saved model, write the map layers, and return the classified layer."""
    inputs = Inputs(spark, data_dir, settings)
    target = resolve_output_namespace(spark, output_dir)
    classifier = inputs.classifier()
    write_land_use_map(
        materialize(inputs.feature_image()),
        inputs.field_points(),
        classifier,
        target,
        settings,
    )
    return target.read_back(LAND_USE_LAYER)


def land_use_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run or resume the full workflow on raw polygons and imagery, and return the classified map."""
    target = resolve_output_namespace(spark, output_dir)
    Workflow(Namespace(spark, data_dir), target, settings).run()
    return target.read_back(LAND_USE_LAYER).drop("color")


def custom_scheme_map(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = COARSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the workflow with custom classes, rules and stretch, and return each cell's label, class and colours."""
    target = resolve_output_namespace(spark, output_dir)
    Workflow(Namespace(spark, data_dir), target, settings).run()
    labels = summarize(
        with_grid_cell(target.read_back(LABEL_POINTS), settings.grid),
        CELL_KEYS,
        label_class_id="min(class_id)",
    )
    cells = (
        target.read_back(LAND_USE_LAYER)
        .join(target.read_back(TRUE_COLOR_LAYER), CELL_KEYS)
        .join(labels, CELL_KEYS, "left")
    )
    return cells.select(
        *CELL_KEYS, "label_class_id", "class_id", "class_name", "color", *tiles.CHANNELS
    )


def publish_trained_map(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Train a random forest or reuse a saved one, and publish the classified and true-colour tile pyramids."""
    target = resolve_output_namespace(spark, output_dir)
    workflow = Workflow(Namespace(spark, data_dir), target, settings, tiles=True)
    if train:
        workflow.run()
    else:
        workflow.run_without_training()
    color_tiles = target.read_back(TRUE_COLOR_TILES).selectExpr(
        "'true_color' AS layer", "*"
    )
    class_tiles = target.read_back(LAND_USE_TILES).selectExpr(
        "'land_use' AS layer", "*"
    )
    return color_tiles.unionByName(class_tiles, allowMissingColumns=True)


def land_use_tiles(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the classified map as a pyramid of web map tiles in the class palette."""
    pyramid = tiles.build_class_pyramid(
        Inputs(spark, data_dir, settings).land_use(), settings.grid, settings.scheme
    )
    return write_tiles(
        resolve_output_namespace(spark, output_dir), LAND_USE_TILES, pyramid
    )


def train_on_polygon_cells(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Train a random forest on all cells inside tagged polygons instead of sampled centroids, and return its map."""
    inputs = Inputs(spark, data_dir, settings)
    cells = filter_complete_cells(inputs.feature_image())
    polygons = inputs.classed_polygons_near_aoi()
    return train_and_classify_cells(
        zonal.with_polygon_labels(cells, polygons, settings), settings
    )


def spectral_clusters(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Group the composite's cells into eight spectral clusters, for areas with no tagged polygons to train on."""
    return clustering.cluster_cells(
        filter_complete_cells(Inputs(spark, data_dir, settings).feature_image()),
        settings.seed,
    )


def nearest_training_spectrum(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Find each cell's nearest training sample and its spectral distance, to show where a model extrapolates."""
    inputs = Inputs(spark, data_dir, settings)
    return find_nearest_samples(
        filter_complete_cells(inputs.feature_image()),
        inputs.split_samples().filter(TRAIN),
    )


def map_accuracy_by_class(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute the map's producer's and user's accuracy per class, using field points as ground truth."""
    inputs = Inputs(spark, data_dir, settings)
    return map_checks.compute_accuracy_per_class(
        inputs.field_points(), inputs.land_use(), settings.grid, settings.scheme
    )


def class_area_estimates(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Estimate each class's area and its standard error, using field points to correct for misclassification."""
    inputs = Inputs(spark, data_dir, settings)
    return map_checks.estimate_areas(
        inputs.field_points(), inputs.land_use(), settings.grid, settings.scheme
    )


def model_version_changes(
    spark: SparkSession,
    data_dir: str,
    challenger: str = DEFAULT_CHALLENGER,
    settings: LandUseSettings = DEFAULTS,
) -> DataFrame:
    """Compare the map predictions of the current model version and the ``challenger`` version."""
    inputs = Inputs(spark, data_dir, settings)
    current_model = inputs.classifier()
    challenger_model = inputs.classifier(challenger)
    return map_checks.compare_models(
        inputs.feature_image(), current_model, challenger_model
    )


def land_use_change(
    spark: SparkSession,
    data_dir: str,
    turning_day: date = DEFAULT_TURNING_DAY,
    settings: LandUseSettings = DEFAULTS,
) -> DataFrame:
    """Split the year at ``turning_day`` and return the cells whose class differs between the two periods."""
    inputs = Inputs(spark, data_dir, settings)
    return map_checks.compare_periods(
        clip(inputs.clear_observations(), settings), inputs.classifier(), turning_day
    )


def map_confidence(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Return the vote count and share of each cell's predicted class, to show where field labels would help most."""
    inputs = Inputs(spark, data_dir, settings)
    predictions = with_vote_counts(
        inputs.classifier().classify(inputs.feature_image())
    ).filter("votes IS NOT NULL")
    return predictions.selectExpr(
        "px", "py", "classification AS class_id", "votes", "vote_share"
    )


def land_use_totals(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Return the map legend with the cell count, area in hectares and share of each class."""
    return zonal.hectares_per_class(
        Inputs(spark, data_dir, settings).land_use(), settings
    )


def land_use_by_area(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute the hectares of each class per study area."""
    inputs = Inputs(spark, data_dir, settings)
    return zonal.hectares_per_area(inputs.areas(), inputs.land_use(), settings)


def tag_map_disagreements(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Find polygons whose tag-derived class does not match the classified cells inside them."""
    inputs = Inputs(spark, data_dir, settings)
    return zonal.find_mismatched_polygons(
        inputs.classed_polygons_near_aoi(), inputs.land_use(), settings
    )


def smooth_land_use(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Remove speckle from the map with a 3x3 majority filter."""
    return patches.apply_majority_filter(
        patches.cells_to_runs(Inputs(spark, data_dir, settings).land_use())
    )


def land_patches(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute metrics for each connected patch in the map, such as a single lake, town or wood."""
    return patches.measure_patches(
        patches.cells_to_runs(Inputs(spark, data_dir, settings).land_use())
    )


def vectorize_land_patches(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Convert the map to a vector layer with one polygon per connected patch, preserving holes."""
    return patches.outline_patches(
        patches.cells_to_runs(Inputs(spark, data_dir, settings).land_use()),
        settings.grid,
    )


def distance_to_water(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    water_class_id: int = WATER.class_id,
) -> DataFrame:
    """Compute the shortest-path distance across the map from each classified cell to open water."""
    distances = spreading.compute_distance_to_class(
        Inputs(spark, data_dir, settings).land_use(), water_class_id
    )
    return distances.withColumnsRenamed(
        {"steps": "step_count", "goal_px": "water_px", "goal_py": "water_py"}
    )


def fill_map_gaps(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Fill map gaps caused by clouds and missing bands by propagating neighbouring classes inward."""
    inputs = Inputs(spark, data_dir, settings)
    filled_cells = spreading.fill_gaps(
        inputs.land_use(), clip(inputs.pixels(), settings)
    )
    return filled_cells.withColumnRenamed("steps", "fill_round")
