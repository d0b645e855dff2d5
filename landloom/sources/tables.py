"""Names and schemas of all tables that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass

from landloom.functions.spectral import BANDS, FEATURES


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: ordered column names and types, and the columns that writers must populate."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_CELL_COLUMNS = {"px": "int", "py": "int"}
_BBOX_COLUMNS = dict.fromkeys(("west", "south", "east", "north"), "double")
_LABEL_COLUMNS = {"class_id": "bigint", "class_name": "string"}
_POINT_COLUMNS = {"point_id": "bigint", "lon": "double", "lat": "double"}
_REFLECTANCE_COLUMNS = dict.fromkeys(BANDS, "double")
_FEATURE_COLUMNS = dict.fromkeys(FEATURES, "double")
_VIEW_COLUMNS = {
    **dict.fromkeys(
        ("center_lon", "center_lat", "south", "west", "north", "east"), "double"
    ),
    "wkt": "string",
}

# Inputs

AIR_READINGS = Table(
    "air_readings",
    {
        "location": "string",
        "city": "string",
        "country": "string",
        "pollutant": "string",
        "value": "double",
        "unit": "string",
        "timestamp": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "source_name": "string",
        "averaged_over_in_hours": "double",
    },
)
MAP_FEATURES = Table(
    "map_features",
    {
        "osm_id": "bigint",
        "osm_way_id": "bigint",
        "feature_type": "string",
        "all_tags": "array<struct<key:string,value:string>>",
        "geometry": "array<array<array<struct<lon:double,lat:double>>>>",
    },
)
SCENES = Table(
    "scenes",
    {"scene_id": "bigint", "acquired": "date", "cloud_pct": "double", **_BBOX_COLUMNS},
)
SCENE_PIXELS = Table(
    "scene_pixels",
    {
        "scene_id": "bigint",
        **_CELL_COLUMNS,
        **dict.fromkeys(BANDS, "int"),
        "qa60": "int",
    },
)
SURVEY_POINTS = Table("survey_points", {**_POINT_COLUMNS, **_LABEL_COLUMNS})
BAND_SAMPLES = Table(
    "band_samples", {**_POINT_COLUMNS, **_LABEL_COLUMNS, **_REFLECTANCE_COLUMNS}
)
STUDY_AREAS = Table(
    "study_areas", {"area_id": "bigint", "area_name": "string", **_BBOX_COLUMNS}
)
ZONE_OUTLINES = Table(
    "zone_outlines", {"zone_id": "bigint", "zone_name": "string", "wkt": "string"}
)

# Validated map polygons

POLYGON_STORE = Table("polygon_store", {**MAP_FEATURES.columns, **_BBOX_COLUMNS})
POLYGON_QUARANTINE = Table(
    "polygon_quarantine", {**MAP_FEATURES.columns, "fault": "string"}
)

# Models

FOREST_NODES = Table(
    "forest_nodes",
    {
        "model_version": "string",
        "tree_index": "bigint",
        "node_id": "bigint",
        "feature": "string",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "class_id": "bigint",
    },
    required=("model_version", "tree_index", "node_id"),
)
MODEL_RUNS = Table(
    "model_runs",
    {
        "model_version": "string",
        "trained_at": "timestamp",
        "train_count": "bigint",
        "test_count": "bigint",
        "overall_accuracy": "double",
        "kappa": "double",
        "confusion_matrix_json": "string",
        "variable_importance_json": "string",
    },
    required=("model_version", "trained_at"),
)

# Intermediate tables of the land-use pipeline

LABEL_POINTS = Table("label_points", {**_POINT_COLUMNS, **_LABEL_COLUMNS})
FEATURE_IMAGE = Table("feature_image", {**_CELL_COLUMNS, **_FEATURE_COLUMNS})
TRAINING_SAMPLES = Table(
    "training_samples", {"point_id": "bigint", **_LABEL_COLUMNS, **_FEATURE_COLUMNS}
)

# Map layers

STATION_MARKERS = Table(
    "station_markers",
    {
        "location": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "reading_count": "bigint",
        "pm25": "double",
        "color": "string",
        "label": "string",
        "tooltip": "string",
        "popup": "string",
    },
)
STATION_LEGEND = Table(
    "station_legend",
    {"band_rank": "int", "upper_bound": "double", "color": "string", "label": "string"},
)
STATION_VIEW = Table("station_view", _VIEW_COLUMNS)

LAND_USE_LAYER = Table(
    "land_use_layer", {**_CELL_COLUMNS, **_LABEL_COLUMNS, "color": "string"}
)
TRUE_COLOR_LAYER = Table(
    "true_color_layer", {**_CELL_COLUMNS, "red": "int", "green": "int", "blue": "int"}
)
SAMPLE_MARKERS = Table(
    "sample_markers",
    {
        "layer_rank": "int",
        "layer": "string",
        "class_id": "bigint",
        **_POINT_COLUMNS,
        "color": "string",
        "tooltip": "string",
    },
)
LAND_USE_LEGEND = Table(
    "land_use_legend", {**_LABEL_COLUMNS, "thai_label": "string", "color": "string"}
)
LAND_USE_VIEW = Table("land_use_view", _VIEW_COLUMNS)
