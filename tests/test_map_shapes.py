"""Test smoothing, patches, outlines and region growing against brute force, using blocks much smaller than the map."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from landloom.functions.wkt import geometry_from_wkt
from landloom.operators.raster import patches, spreading
from landloom.queries import land_use, vector
from landloom.queries.inputs import Inputs
from landloom.settings import DEFAULTS
from landloom.sources.namespace import create_literal_df
from tests.support import (
    find_connected_components,
    get_query_plan,
    collect_dicts,
    session_settings,
    collect_sorted_tuples,
)

GRID = DEFAULTS.grid
SMALL_BLOCK_SIZE = 8


def beside(cell):
    x, y = cell
    return [(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]


def make_noisy_map():
    rng = random.Random(2)
    cells = [
        (x, y) for x in range(-9, 22) for y in range(-5, 19) if rng.random() < 0.85
    ]
    return {cell: rng.choices((1, 2, 3, 4), (1, 75, 15, 9))[0] for cell in cells}


def make_serpentine_map():
    """Build a map with a long path that winds through many blocks and ends in water, plus a disconnected region."""
    path_cells = {(x, y): 3 for x in range(18) for y in range(0, 6, 2)} | {
        (17, 1): 3,
        (0, 3): 3,
    }
    return path_cells | {(0, 0): 1, (40, 40): 4, (41, 40): 2}


MAPS = {"speckled": make_noisy_map(), "winding": make_serpentine_map(), "empty": {}}


@pytest.fixture(params=MAPS)
def classes(request):
    return MAPS[request.param]


def make_class_map_df(spark, classes):
    return create_literal_df(
        spark,
        [(*cell, class_id) for cell, class_id in classes.items()],
        "px int, py int, class_id long",
    )


def patches_by_anchor(classes):
    components = find_connected_components(
        classes,
        lambda cell: [
            neighbor
            for neighbor in beside(cell)
            if classes.get(neighbor) == classes[cell]
        ],
    )
    return {min(patch, key=lambda cell: cell[::-1]): patch for patch in components}


def measures(classes):
    return sorted(
        (
            *anchor,
            classes[anchor],
            len(patch),
            sum(neighbor not in patch for cell in patch for neighbor in beside(cell)),
            min(x for x, _ in patch),
            max(x for x, _ in patch),
            max(y for _, y in patch),
        )
        for anchor, patch in patches_by_anchor(classes).items()
    )


def grow_regions(seed_labels, cells, choose_label):
    """Propagate seed labels breadth-first and return the label and distance of each reachable cell."""
    visited, distance = {cell: (label, 0) for cell, label in seed_labels.items()}, 0
    while True:
        distance += 1
        candidates = {
            cell: [
                visited[neighbor][0] for neighbor in beside(cell) if neighbor in visited
            ]
            for cell in cells
            if cell not in visited
        }
        frontier = {
            cell: (choose_label(labels), distance)
            for cell, labels in candidates.items()
            if labels
        }
        if not frontier:
            return visited
        visited |= frontier


def expected_paths_to_water(classes):
    visited = grow_regions(
        {cell: cell[::-1] for cell, class_id in classes.items() if class_id == 1},
        classes,
        min,
    )
    nearest_water = {
        cell: (distance, *water_yx[::-1])
        for cell, (water_yx, distance) in visited.items()
    }
    return sorted(
        (*cell, class_id, *nearest_water.get(cell, (None,) * 3))
        for cell, class_id in classes.items()
    )


def expected_gap_fill(classes, cells):
    visited = grow_regions(
        classes, cells, lambda labels: max(sorted(labels), key=labels.count)
    )
    return sorted((*cell, *visited.get(cell, (None, None))) for cell in cells)


def assert_outlines(outlines_df, classes):
    expected = patches_by_anchor(classes)
    for row in collect_dicts(
        outlines_df.withColumn("geometry", geometry_from_wkt("wkt"))
    ):
        patch = expected.pop((row["anchor_px"], row["anchor_py"]))
        [polygon] = row["geometry"]
        rings = [[vertex_to_grid_corner(vertex) for vertex in ring] for ring in polygon]
        assert (row["cell_count"], row["corner_count"]) == (
            len(patch),
            sum(len(ring) - 1 for ring in rings),
        )
        # Grid y increases southward, so a ring that is counterclockwise on the map has a negative shoelace sum.
        areas = [
            -sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring)) // 2
            for ring in rings
        ]
        assert sum(areas) == len(patch) and all(area < 0 for area in areas[1:])
        traced_edges = []
        for ring in rings:
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
            is_vertical = [x1 == x2 for (x1, _), (x2, _) in pairwise(ring)]
            assert all(
                previous != current
                for previous, current in pairwise(is_vertical + is_vertical[:1])
            )
            for (x1, y1), (x2, y2) in map(sorted, pairwise(ring)):
                assert x1 == x2 or y1 == y2
                traced_edges += [[(x1 - 1, y), (x1, y)] for y in range(y1, y2)]
                traced_edges += [[(x, y1 - 1), (x, y1)] for x in range(x1, x2)]
        assert sorted(traced_edges) == sorted(
            sorted((cell, neighbor))
            for cell in patch
            for neighbor in beside(cell)
            if neighbor not in patch
        )
    assert not expected


def vertex_to_grid_corner(vertex):
    grid_coords = (
        (vertex["lon"] - GRID.west) / GRID.cell_degrees,
        (GRID.north - vertex["lat"]) / GRID.cell_degrees,
    )
    corner = tuple(map(round, grid_coords))
    assert grid_coords == pytest.approx(corner, abs=1e-4)
    return corner


def test_majority_filter_includes_neighbors_across_blocks(spark, classes):
    def compute_majority(x, y):
        neighborhood = [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        votes = Counter(classes[cell] for cell in neighborhood if cell in classes)
        return votes.total(), max(
            votes,
            key=lambda class_id: (
                votes[class_id],
                class_id == classes[x, y],
                -class_id,
            ),
        )

    actual_df = patches.apply_majority_filter(
        patches.cells_to_runs(make_class_map_df(spark, classes)), SMALL_BLOCK_SIZE
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (*cell, class_id, *compute_majority(*cell))
        for cell, class_id in classes.items()
    )


def test_patches_are_merged_across_blocks(spark, classes):
    assert collect_sorted_tuples(
        patches.measure_patches(
            patches.cells_to_runs(make_class_map_df(spark, classes)), 2
        )
    ) == measures(classes)


def test_outlines_trace_each_boundary_edge_once_in_simple_rings(spark, classes):
    assert_outlines(
        patches.outline_patches(
            patches.cells_to_runs(make_class_map_df(spark, classes)),
            GRID,
            SMALL_BLOCK_SIZE,
        ),
        classes,
    )


def test_distance_to_water_follows_shortest_path_across_blocks(spark, classes):
    assert collect_sorted_tuples(
        spreading.compute_distance_to_class(
            make_class_map_df(spark, classes), 1, SMALL_BLOCK_SIZE
        )
    ) == expected_paths_to_water(classes)


def test_gaps_are_filled_by_majority_across_blocks(spark, classes):
    seed_classes = {
        cell: class_id
        for cell, class_id in classes.items()
        if class_id in (1, 4) or cell[0] == -9
    }
    actual_df = spreading.fill_gaps(
        make_class_map_df(spark, seed_classes),
        make_class_map_df(spark, classes),
        SMALL_BLOCK_SIZE,
    )
    assert collect_sorted_tuples(actual_df) == expected_gap_fill(seed_classes, classes)


def test_large_patch_with_holes_is_outlined_with_small_arrow_batches(spark):
    classes = {
        (x, y): 2
        for x in range(60)
        for y in range(60)
        if (x % 3, y % 3) != (1, 1) and (x, y) != (2, 2)
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_outlines(
            patches.outline_patches(
                patches.cells_to_runs(make_class_map_df(spark, classes)),
                GRID,
                SMALL_BLOCK_SIZE,
            ),
            classes,
        )


def test_later_iterations_process_only_frontier_and_release_stale_scratch_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "SHEET_SHIFT", 0)
    water_cells = {(x, y): 1 for x in range(40) for y in range(16, 56)}
    classes = water_cells | {(x, 0): 3 for x in range(1, 48)} | {(0, 0): 1}
    original_settle = spreading._settle
    original_materialize = spreading.materialize_measured
    reads = []
    writes = []

    def spy_settle(cells_df, *args):
        reads.append((cells_df.count(), "PartitionFilters" in get_query_plan(cells_df)))
        return original_settle(cells_df, *args)

    def spy_materialize(df, **kwargs):
        materialized_df, metrics = original_materialize(df, **kwargs)
        writes.append(
            (
                materialized_df.count(),
                [
                    Path(file.removeprefix("file:"))
                    for file in materialized_df.inputFiles()
                ],
            )
        )
        return materialized_df, metrics

    monkeypatch.setattr(spreading, "_settle", spy_settle)
    monkeypatch.setattr(spreading, "materialize_measured", spy_materialize)
    assert collect_sorted_tuples(
        spreading.compute_distance_to_class(
            make_class_map_df(spark, classes), 1, SMALL_BLOCK_SIZE
        )
    ) == expected_paths_to_water(classes)
    assert len(reads) > 6 and all(
        cell_count <= 2 * SMALL_BLOCK_SIZE and is_pruned
        for cell_count, is_pruned in reads[2:-1]
    )
    assert writes[1][0] > 700 and all(
        row_count <= 4 * SMALL_BLOCK_SIZE for row_count, _ in writes[5:]
    )
    assert sum(any(map(Path.exists, paths)) for _, paths in writes) <= len(writes) // 2


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_classified_map_queries_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    inputs = Inputs(spark, data_dir)
    classes = {(px, py): class_id for px, py, class_id in inputs.land_use().collect()}
    imaged_cells = {
        cell
        for cell in collect_sorted_tuples(inputs.pixels(), "px", "py")
        if all(0 <= index <= 2225 for index in cell)
    }
    assert collect_sorted_tuples(land_use.land_patches(spark, data_dir)) == measures(
        classes
    )
    assert_outlines(land_use.vectorize_land_patches(spark, data_dir), classes)
    assert collect_sorted_tuples(
        land_use.distance_to_water(spark, data_dir)
    ) == expected_paths_to_water(classes)
    assert collect_sorted_tuples(
        land_use.fill_map_gaps(spark, data_dir)
    ) == expected_gap_fill(classes, imaged_cells)


def test_rasterized_labels_are_vectorized_directly_from_runs(spark, odd_dir):
    classes = {
        (row.px, row.py): row.class_id
        for row in vector.rasterize_labels(spark, odd_dir).collect()
    }
    assert_outlines(vector.vectorize_label_patches(spark, odd_dir), classes)
