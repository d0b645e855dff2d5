"""Test that a dissolved layer covers the same area as its input, without overlaps, in one polygon per region."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from landloom import Box
from landloom.functions.wkt import geometry_from_wkt
from landloom.operators.vector.dissolve import describe_layer, dissolve
from landloom.queries import vector
from landloom.queries.inputs import Inputs
from landloom.settings import DEFAULTS
from landloom.sources.namespace import create_literal_df
from landloom.sources.tables import MAP_FEATURES
from tests.odd_tables import make_rectangle, make_ring
from tests.support import collect_dicts, collect_sorted_tuples


def make_shapes_df(spark, shapes):
    return create_literal_df(
        spark, shapes, f"class_id long, geometry {MAP_FEATURES.columns['geometry']}"
    )


def sides(outline):
    return list(pairwise((vertex["lon"], vertex["lat"]) for vertex in outline))


def contains_points(geometry, x, y):
    inside_any = np.zeros(x.shape, bool)
    for polygon in geometry:
        inside = np.zeros(x.shape, bool)
        for (x1, y1), (x2, y2) in (edge for ring in polygon for edge in sides(ring)):
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
        inside_any |= inside
    return inside_any


def assert_clean_layer(shapes, layer, clip_box, sample_box, misses):
    """Compare input and output at random points in ``sample_box``, allowing ``misses`` mismatches from edge rounding."""
    x, y = (
        np.random.default_rng(1)
        .uniform(
            (sample_box.west, sample_box.south),
            (sample_box.east, sample_box.north),
            (20_000, 2),
        )
        .T
    )
    expected, actual, coverage_counts = (np.zeros(x.shape, int) for _ in range(3))
    for shape in sorted(shapes, key=lambda shape: -shape["class_id"]):
        expected[contains_points(shape["geometry"], x, y)] = shape["class_id"]
    expected[
        (x < clip_box.west)
        | (x > clip_box.east)
        | (y < clip_box.south)
        | (y > clip_box.north)
    ] = 0

    edge_counts = Counter()
    for row in layer:
        inside = contains_points(row["geometry"], x, y)
        actual[inside], coverage_counts = row["class_id"], coverage_counts + inside
        [polygon] = row["geometry"]
        for ring_index, edges in enumerate(map(sides, polygon)):
            (x0, y0), _ = edges[0]
            signed_area = sum(
                (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
                for (x1, y1), (x2, y2) in edges
            )
            assert (signed_area > 0) == (ring_index == 0)
            assert (
                len({start for start, _ in edges}) == len(edges)
                and edges[0][0] == edges[-1][1]
            )
            edge_counts.update((row["class_id"], *sorted(edge)) for edge in edges)
    assert coverage_counts.max() == max(edge_counts.values()) == 1
    assert (actual != expected).sum() <= misses


def test_merges_adjacent_polygons_subtracts_lower_class_ids_and_clips_to_box(spark):
    shapes = [
        (3, [[make_rectangle(-5, 0, 4, 9)]]),
        (3, [[make_rectangle(4, 0, 9, 9)[::-1]]]),
        (1, [[make_rectangle(1, 1, 8, 8), make_rectangle(2, 2, 7, 7)]]),
        (2, [[make_rectangle(3, 3, 4, 4)], [make_rectangle(4, 4, 5, 5)]]),
        (2, [[make_rectangle(3, 3, 4, 4)]]),
        (4, [[make_rectangle(2, 2, 3, 3)], [make_rectangle(10, 0, 12, 1)]]),
    ]
    assert collect_sorted_tuples(
        describe_layer(dissolve(make_shapes_df(spark, shapes), Box(0, 0, 10, 10))),
        "class_id",
        "wkt",
    ) == [
        (
            class_id,
            "POLYGON("
            + ", ".join(
                f"({', '.join(f'{x}.0 {y}.0' for x, y in r.split())})" for r in rings
            )
            + ")",
        )
        for class_id, *rings in [
            (1, "11 81 88 18 11", "22 27 77 72 22"),
            (2, "33 43 44 34 33"),
            (2, "44 54 55 45 44"),
            (3, "00 90 99 09 00", "11 18 88 81 11"),
            (3, "22 72 77 27 22", "33 34 44 43 33", "44 45 55 54 44"),
        ]
    ]


def test_hole_is_assigned_to_its_shell_when_island_touches_edge_midpoint(spark):
    shapes = [
        (1, [[make_rectangle(0, 0, 8, 8), make_rectangle(2, 2, 6, 6)]]),
        (1, [[make_ring((2, 4), (4, 3), (4, 5))]]),
    ]
    layer_df = describe_layer(
        dissolve(make_shapes_df(spark, shapes), Box(0, 0, 10, 10))
    )
    assert collect_sorted_tuples(layer_df, "vertex_count", "hole_count") == [
        (4, 0),
        (10, 1),
    ]


@pytest.mark.parametrize(
    ("unit", "misses"),
    [(1e-2, 2), (3e-7, 4000)],
    ids=["coarse", "at the lattice's limit"],
)
def test_self_intersecting_polygons_with_shared_vertices_and_edges_dissolve_into_valid_layer(
    spark, unit, misses
):
    rng = random.Random(3)

    def make_random_geometry():
        x = rng.randrange(-14, 12)
        y = rng.randrange(-14, 12)
        vertices = [
            ((x + rng.randrange(6)) * unit, (y + rng.randrange(6)) * unit)
            for _ in range(rng.randint(3, 6))
        ]
        return [[make_ring(*vertices)] * rng.choice((1, 1, 1, 2))]

    shapes_df = make_shapes_df(
        spark, [(rng.randint(1, 4), make_random_geometry()) for _ in range(150)]
    )
    clip_box, sample_box = (
        Box(
            -half_width * unit, -half_width * unit, half_width * unit, half_width * unit
        )
        for half_width in (11, 13)
    )
    assert_clean_layer(
        collect_dicts(shapes_df),
        collect_dicts(dissolve(shapes_df, clip_box)),
        clip_box,
        sample_box,
        misses,
    )


def test_sample_polygons_dissolve_into_valid_layer(spark, sample_dir):
    layer_df = vector.dissolve_class_polygons(spark, sample_dir).withColumn(
        "geometry", geometry_from_wkt("wkt")
    )
    shapes = collect_dicts(Inputs(spark, sample_dir).classed_polygons())
    assert_clean_layer(
        shapes,
        collect_dicts(layer_df),
        DEFAULTS.aoi,
        Box(100.4495, 14.4465, 100.4535, 14.4505),
        misses=20,
    )
