import hashlib
import random

import pytest
from pyspark.sql import functions as F

from landloom import Box, Namespace
from landloom.functions import geometry
from landloom.functions.wkt import geometry_from_wkt
from landloom.operators.vector import labels, polygons
from landloom.queries import vector
from landloom.settings import DEFAULTS
from landloom.sources.namespace import create_literal_df
from landloom.sources.tables import MAP_FEATURES, STUDY_AREAS
from tests.odd_tables import make_polygon_feature, make_rectangle, random_star_ring
from tests.support import (
    INF,
    evaluate_column_function,
    frame,
    collect_dicts,
    collect_sorted_tuples,
)

# Case name -> (WKT, whether it intersects the unit box, centroid).
SHAPES = {
    "touches a corner": ("POLYGON((1 1, 2 1, 2 2, 1 2, 1 1))", True, (1.5, 1.5)),
    "holds the box": ("POLYGON((-1 -1, 2 -1, 2 2, -1 2, -1 -1))", True, (0.5, 0.5)),
    "crosses it": ("POLYGON((-1 0.4, 2 0.4, 2 0.6, -1 0.6, -1 0.4))", True, (0.5, 0.5)),
    "only the extents overlap": ("POLYGON((0 3, 3 0, 3 3, 0 3))", False, (2, 2)),
    "a slanted side touches": ("POLYGON((0 2, 2 0, 4 4, 0 2))", True, (2, 2)),
    "holds it in a hole": (
        "POLYGON((-2 -2, 4 -2, 4 4, -2 4, -2 -2), (-1 -1, 2 -1, 2 2, -1 2, -1 -1))",
        False,
        (7 / 6, 7 / 6),
    ),
    "concave": (
        "POLYGON((0 0, 3 0, 3 3, 2 3, 2 1, 1 1, 1 3, 0 3, 0 0))",
        True,
        (1.5, 19 / 14),
    ),
    "opposite windings": (
        "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 1, 0 0)), ((2 0, 2 2, 4 2, 4 0, 2 0)))",
        True,
        (2.5, 0.9),
    ),
    "no area": ("POLYGON((5 5, 6 6, 10 10, 5 5))", False, (7, 7)),
    "a shed far away": (
        "POLYGON((100.5123 14.3456, 100.51235 14.3456, 100.51235 14.34565, 100.5123 14.34565, 100.5123 14.3456))",
        False,
        (100.512325, 14.345625),
    ),
}


@pytest.fixture
def shapes(spark):
    df = create_literal_df(
        spark,
        [(name, shape[0]) for name, shape in SHAPES.items()],
        "name string, wkt string",
    )
    return df.withColumn("geometry", geometry_from_wkt("wkt"))


def test_box_filter_keeps_only_intersecting_shapes(shapes):
    actual = {
        row.name
        for row in polygons.filter_intersecting_box(shapes, Box(0, 0, 1, 1)).collect()
    }
    assert actual == {name for name, (_, intersects, _) in SHAPES.items() if intersects}


@pytest.mark.parametrize(
    "rewound", ["ring", "reverse(ring)", "slice(ring, 2, size(ring)) || array(ring[1])"]
)
def test_centroids_do_not_depend_on_winding_or_first_vertex(shapes, rewound):
    reordered_df = shapes.withColumn(
        "geometry", F.expr(f"transform(geometry, p -> transform(p, ring -> {rewound}))")
    )
    for row in polygons.with_centroid(reordered_df).collect():
        assert (row.lon, row.lat) == pytest.approx(
            SHAPES[row.name][2], abs=1e-11
        ), row.name


def test_parses_wkt_into_map_feature_geometry(spark):
    [parsed] = evaluate_column_function(
        spark,
        geometry_from_wkt,
        "string",
        ["multipolygon(((0 0,2 0,2 1,0 1,0 0),(1 1,1 1)),((5 6)))"],
    )
    assert parsed == [
        [make_rectangle(0, 0, 2, 1), [{"lon": 1, "lat": 1}] * 2],
        [[{"lon": 5, "lat": 6}]],
    ]


def test_detects_malformed_geometries(spark):
    square = make_rectangle(0, 0, 1, 1)
    cases = [
        [[square]],
        None,
        [],
        [[]],
        [[[]]],
        [[square[1:]]],
        [[square, None]],
        [[make_rectangle(0, 0, 1, INF)]],
    ]
    assert (
        evaluate_column_function(
            spark, geometry.well_formed, MAP_FEATURES.columns["geometry"], cases
        )
        == [True] + [False] * 7
    )


def test_classification_uses_first_matching_rule_and_first_duplicate_tag(spark):
    cases = [
        ([("building", "yes"), ("natural", "water")], 1),
        ([("waterway", "dam")], 1),
        ([("landuse", "farmland"), ("building", "no")], 2),
        ([("natural", "wood"), ("landuse", "orchard")], 3),
        ([("landuse", "forest"), ("landuse", "meadow")], 4),
        ([("building", None), ("building", "yes")], None),
        ([("landuse", "grass")], None),
    ]
    features_df = frame(
        spark,
        MAP_FEATURES,
        [make_polygon_feature(n, None, *tags) for n, (tags, _) in enumerate(cases)],
    )
    result_df = polygons.classify_by_tags(polygons.select_polygon_features(features_df))
    assert collect_sorted_tuples(result_df, "feature_id", "class_id") == [
        (n, class_id) for n, (_, class_id) in enumerate(cases) if class_id
    ]


@pytest.mark.parametrize(("partitions", "quota"), [(1, 5), (7, 5), (3, 1100)])
def test_label_sampling_selects_lowest_hashes_regardless_of_partitioning(
    spark, partitions, quota
):
    shape = [[random_star_ring(random.Random(1), 9, 9, 2, 5)]]
    rows = [make_polygon_feature(n, shape, ("building", "yes")) for n in range(1200)]
    rows += [make_polygon_feature(-1, shape, ("natural", "water"))] * 2 + [
        make_polygon_feature(None, shape, ("natural", "wood"))
    ]
    classified_df = polygons.classed_polygons(
        frame(spark, MAP_FEATURES, rows).repartition(partitions)
    )
    points_df = labels.sample_label_points(
        labels.select_label_candidates(classified_df, DEFAULTS.aoi), quota, seed=7
    )
    expected_ids = sorted(
        range(1200), key=lambda n: hashlib.md5(f"{n}_7".encode()).hexdigest()
    )[:quota]
    assert collect_sorted_tuples(points_df, "point_id", "class_name") == [
        (-1, "water")
    ] * 2 + [(n, "urban") for n in sorted(expected_ids)]


def test_area_view_wkt_round_trips_to_area_bounds(spark, odd_dir):
    areas = {
        row["area_id"]: row
        for row in collect_dicts(Namespace(spark, odd_dir).read(STUDY_AREAS))
    }
    views = collect_dicts(
        vector.area_views(spark, odd_dir).withColumn(
            "outline", geometry_from_wkt("wkt")
        )
    )
    assert len(views) == len(areas) - 4
    for view in views:
        west, south, east, north = (
            areas[view["area_id"]][bound]
            for bound in ("west", "south", "east", "north")
        )
        assert view["outline"] == [[make_rectangle(west, south, east, north)]]
        assert (view["west"], view["south"], view["east"], view["north"]) == (
            west,
            south,
            east,
            north,
        )
        assert (view["center_lon"], view["center_lat"]) == (
            (west + east) / 2,
            (south + north) / 2,
        )
