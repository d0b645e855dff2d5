"""Spatial joins by great-circle distance.

Points are :func:`landloom.functions.sphere.make_position` structs. Their unit vectors are binned into cubes, which turns
a distance join into an equi-join that also works at the poles and across the antimeridian. Where places and sites are
dense, the cubes are subdivided until few candidate pairs remain, so a large town never needs an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.literals import double
from landloom.functions.sphere import (
    chord_length,
    distance_km,
    squared_chord_length,
    within_km,
)
from landloom.operators.components import connected_components
from landloom.operators.relational import (
    first_row,
    join_lookup,
    repartition_evenly,
    summarize,
)
from landloom.sources.scratch import materialize, materialize_measured

AXES = "xyz"
CUBE_KEYS = [f"_cube_{axis}" for axis in AXES]
# Added to the search radius so that floating-point error cannot drop a pair exactly on the boundary.
DISTANCE_TOLERANCE = 1e-12

# Subdivision stops once the pair count exceeds the per-place and per-candidate budget by at most FEW_PAIRS.
PAIRS_PER_PLACE = 16
PAIRS_PER_CANDIDATE = 128
FEW_PAIRS = 30_000_000
# Each subdivision divides a cube's side by four. Six levels reduce 25 km to a few metres.
SUBDIVISION_SHIFT = 2
MAX_NARROWINGS = 6

# Two cubes are halved until they have at most this many point pairs, and are then compared point by point.
PAIRS_PER_CUBE_PAIR = 100_000
MAX_HALVINGS = 24

# Side length, in cubes, of the blocks in which connected components are first computed locally.
CUBES_PER_BLOCK = 256
# A cube's three coordinates are packed into one BIGINT.
_AXIS_BITS = 21


def sum_within_radius(
    places: DataFrame,
    place_col: str,
    sites: DataFrame,
    site_col: str,
    radius_km: float,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum the places' ``value_cols`` within ``radius_km`` of each distinct site position, grouped by their ``keys``.

    A subdivided cube entirely within a site's radius contributes its pre-aggregated total, so only cubes on the boundary
    are processed further. ``places`` is read several times.
    """
    sum_exprs = {column: f"sum({column})" for column in value_cols}
    cube_side = chord_length(radius_km)
    candidates = materialize(
        _explode_to_nearby_cubes(
            sites.select(site_col).distinct(), site_col, cube_side, radius_km
        )
    )
    contributions = []
    for _ in range(MAX_NARROWINGS):
        if _has_few_pairs(_assign_cube(places, place_col, cube_side), candidates):
            break
        cube_side /= 1 << SUBDIVISION_SHIFT
        cube_totals = materialize(
            summarize(
                _assign_cube(places, place_col, cube_side),
                [*CUBE_KEYS, *keys],
                **sum_exprs,
            )
        )
        in_range = materialize(
            _filter_candidates_in_range(
                _propagate_to_child_cubes(candidates, cube_totals),
                site_col,
                cube_side,
                radius_km,
            )
        )
        contributions.append(in_range.filter("_wholly").join(cube_totals, CUBE_KEYS))
        candidates = in_range.filter("NOT _wholly").drop("_wholly")

    contributions.append(
        _assign_cube(places, place_col, cube_side)
        .join(candidates, CUBE_KEYS)
        .filter(within_km(place_col, site_col, radius_km))
    )
    projected = [df.select(site_col, *keys, *value_cols) for df in contributions]
    return summarize(
        reduce(DataFrame.unionByName, projected), [site_col, *keys], **sum_exprs
    )


def join_nearest_site(
    places: DataFrame,
    place_col: str,
    sites: DataFrame,
    site_col: str,
    radius_km: float,
    tiebreak: str,
) -> DataFrame:
    """Left join each place to its nearest site within ``radius_km``, adding the site's columns and ``distance_km``.

    Ties are broken by the ORDER BY clause ``tiebreak``. A subdivided cube keeps only the sites that can be nearest to
    some point in it (the filtering step of Kanungo et al. 2002), so the result stays exact.
    ``places`` is read several times.
    """
    cube_side = chord_length(radius_km)
    candidates = materialize(
        _explode_to_nearby_cubes(
            first_row(sites, [site_col], tiebreak), site_col, cube_side, radius_km
        )
    )
    for _ in range(MAX_NARROWINGS):
        if _has_few_pairs(_assign_cube(places, place_col, cube_side), candidates):
            break
        cube_side /= 1 << SUBDIVISION_SHIFT
        candidates = materialize(
            _prune_dominated_candidates(
                _propagate_to_child_cubes(
                    candidates, _assign_cube(places, place_col, cube_side)
                ),
                site_col,
                cube_side,
            )
        )

    # Pre-filter with a cheap min aggregate to the sites that are nearest within floating-point tolerance, so that the
    # tie-breaking sort sees about one row per position.
    pairs = _assign_cube(places.select(place_col), place_col, cube_side).join(
        candidates, CUBE_KEYS
    )
    min_distances = summarize(
        pairs,
        [place_col, *CUBE_KEYS],
        _least=F.min(squared_chord_length(place_col, site_col)),
    )
    nearest_candidates = (
        min_distances.join(candidates, CUBE_KEYS)
        .filter(
            F.sqrt(squared_chord_length(place_col, site_col))
            <= F.sqrt("_least") + DISTANCE_TOLERANCE
        )
        .withColumn("distance_km", distance_km(place_col, site_col))
        .filter(f"distance_km <= {double(radius_km)}")
        .drop(*CUBE_KEYS, site_col, "_least")
    )
    nearest = first_row(
        nearest_candidates,
        [f"{place_col}.lon", f"{place_col}.lat"],
        f"distance_km, {tiebreak}",
    )
    return join_lookup(places, nearest, [place_col], "left")


def cluster_by_distance(rows: DataFrame, point: str, radius_km: float) -> DataFrame:
    """Add a ``cluster`` id using single-linkage clustering, connecting points at most ``radius_km`` apart.

    Cubes are small enough that all points in one are within range of each other, so even a dense cube is a single graph
    node and needs no self-join. Two cubes are linked as soon as one pair of their points is found within range.
    ``rows`` is read twice.
    """
    cube_side = chord_length(radius_km) / math.sqrt(3) - DISTANCE_TOLERANCE
    if cube_side * 2 ** (_AXIS_BITS - 1) <= 1:
        raise ValueError(f"A hop of {radius_km} km is too short to index")
    node_expr = " + ".join(
        f"shiftleft({axis}, {i * _AXIS_BITS})" for i, axis in enumerate(CUBE_KEYS)
    )
    indexed_rows = _assign_cube(rows, point, cube_side).selectExpr(
        "*", f"{node_expr} AS node"
    )
    points = materialize(
        indexed_rows.selectExpr("node", f"{point} AS point").distinct()
    )
    clusters = connected_components(_find_connected_cubes(points, cube_side, radius_km))
    return (
        join_lookup(indexed_rows, clusters, ["node"], "left")
        .withColumn("cluster", F.coalesce("component", "node"))
        .drop(*CUBE_KEYS, "node", "component")
    )


def explode_to_neighbourhoods(
    rows: DataFrame, point: str, radius_km: float
) -> DataFrame:
    """Replicate each row to every cube that may hold a point within ``radius_km``; ``is_home`` flags its own cube."""
    cube_side = 2 * chord_length(radius_km)
    is_home = " AND ".join(
        f"_cube_{axis} = floor({point}.{axis} / {double(cube_side)})" for axis in AXES
    )
    return _explode_to_nearby_cubes(rows, point, cube_side, radius_km).selectExpr(
        "*", f"{is_home} AS is_home"
    )


def _assign_cube(rows: DataFrame, point: str, cube_side: float) -> DataFrame:
    return rows.selectExpr(
        "*",
        *(
            f"floor({point}.{axis} / {double(cube_side)}) AS _cube_{axis}"
            for axis in AXES
        ),
    )


def _explode_to_nearby_cubes(
    rows: DataFrame, point: str, cube_side: float, radius_km: float
) -> DataFrame:
    """Replicate each row to every cube that may hold a point within ``radius_km`` of it."""
    chord_radius = double(chord_length(radius_km) + DISTANCE_TOLERANCE)
    for axis in AXES:
        first, last = (
            f"floor(({point}.{axis} {sign} {chord_radius}) / {double(cube_side)})"
            for sign in "-+"
        )
        rows = rows.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _cube_{axis}"
        )
    return rows


def _has_few_pairs(places: DataFrame, candidates: DataFrame) -> bool:
    cube_counts = summarize(places, CUBE_KEYS, places="count(*)").join(
        summarize(candidates, CUBE_KEYS, sites="count(*)"), CUBE_KEYS
    )
    pair_budget = f"{PAIRS_PER_PLACE} * places + {PAIRS_PER_CANDIDATE} * sites"
    excess_pairs = cube_counts.selectExpr(
        f"sum(double(places) * sites - ({pair_budget}))"
    ).first()[0]
    return excess_pairs is None or excess_pairs <= FEW_PAIRS


def _propagate_to_child_cubes(candidates: DataFrame, places: DataFrame) -> DataFrame:
    """Replicate each cube's candidates to its child cubes that contain a place."""
    parent_keys = {key: f"_parent{key}" for key in CUBE_KEYS}
    return (
        places.select(*CUBE_KEYS)
        .distinct()
        .selectExpr(
            "*",
            *(
                f"shiftright({key}, {SUBDIVISION_SHIFT}) AS {parent_key}"
                for key, parent_key in parent_keys.items()
            ),
        )
        .join(
            repartition_evenly(candidates).withColumnsRenamed(parent_keys),
            list(parent_keys.values()),
        )
        .drop(*parent_keys.values())
    )


def _cube_centre(cube_side: float) -> dict[str, str]:
    return {axis: f"(_cube_{axis} + 0.5D) * {double(cube_side)}" for axis in AXES}


def _filter_candidates_in_range(
    candidates: DataFrame, site_col: str, cube_side: float, radius_km: float
) -> DataFrame:
    """Keep the candidates whose radius intersects their cube; ``_wholly`` flags those that cover it entirely."""
    offsets = [
        f"abs({centre} - {site_col}.{axis})"
        for axis, centre in _cube_centre(cube_side).items()
    ]
    min_distance, max_distance = (
        "sqrt("
        + " + ".join(
            f"pow(greatest({offset} {sign} {double(cube_side / 2)}, 0), 2)"
            for offset in offsets
        )
        + ")"
        for sign in "-+"
    )
    in_range = candidates.filter(
        f"{min_distance} <= {double(chord_length(radius_km) + DISTANCE_TOLERANCE)}"
    )
    return in_range.selectExpr(
        "*",
        f"{max_distance} < {double(chord_length(radius_km) - DISTANCE_TOLERANCE)} AS _wholly",
    )


def _prune_dominated_candidates(
    candidates: DataFrame, site_col: str, cube_side: float
) -> DataFrame:
    """Drop the candidates that are farther from every point in their cube than the site nearest to its centre."""
    # Among unit vectors, nearer means a larger dot product.
    centre = _cube_centre(cube_side)
    dot_product = " + ".join(f"{centre[axis]} * {site_col}.{axis}" for axis in AXES)
    nearest_to_centre = summarize(
        candidates, CUBE_KEYS, _best=f"max_by({site_col}, {dot_product})"
    )
    min_margin = " + ".join(
        f"{centre[axis]} * (_best.{axis} - {site_col}.{axis}) - {double(cube_side / 2)} * abs(_best.{axis} - {site_col}.{axis})"
        for axis in AXES
    )
    return (
        join_lookup(candidates, nearest_to_centre, CUBE_KEYS)
        .filter(f"{min_margin} <= 1e-14")
        .drop("_best")
    )


def _find_connected_cubes(
    points: DataFrame, cube_side: float, radius_km: float
) -> DataFrame:
    """Return the cube pairs with points within ``radius_km`` of each other, as edges for :func:`connected_components`.

    Most pairs are resolved by one probe point per cube or by the distance between their bounding boxes. Dense unresolved
    pairs are repeatedly halved into pairs of smaller cubes, until a match is found or few points are left to compare.
    """
    edge_cols = ["a", "b", "block"]
    cubes = _summarize_cubes(points, cube_side)
    block_expr = (
        f"array({', '.join(f'{axis} div {CUBES_PER_BLOCK}' for axis in CUBE_KEYS)})"
    )
    neighbours = cubes.selectExpr(
        "node AS a", "cube AS near", f"{block_expr} AS block", *CUBE_KEYS
    )
    for axis in CUBE_KEYS:
        neighbours = neighbours.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 2, {axis} + 2))")
        )
    pairs = neighbours.join(
        cubes.selectExpr("node AS b", "cube AS far", *CUBE_KEYS).hint("merge"),
        CUBE_KEYS,
    ).filter("a < b")

    edges = []
    for level in range(MAX_HALVINGS + 1):
        candidate_pairs = pairs.filter(
            _within_distance_sql("near.least", "near.most", "far", radius_km)
        )
        pairs, stats = materialize_measured(
            candidate_pairs.select(
                *edge_cols,
                "near",
                "far",
                within_km("near.probe", "far.probe", radius_km).alias("linked"),
            ),
            most="nvl(max(IF(linked, 0, double(near.size) * far.size)), 0)",
        )
        edges.append(pairs.filter("linked").select(*edge_cols))
        pairs = pairs.join(edges[-1].select("a", "b").distinct(), ["a", "b"], "anti")
        if stats["most"] <= PAIRS_PER_CUBE_PAIR or level == MAX_HALVINGS:
            break
        cube_side /= 2
        child_cubes = materialize(
            _summarize_cubes(points, cube_side).selectExpr(
                "transform(cube.at, axis -> axis >> 1) AS whole", "cube"
            )
        )
        for cube_col in ("near", "far"):
            parent_pairs = pairs.withColumn("whole", F.col(f"{cube_col}.at")).drop(
                cube_col
            )
            pairs = parent_pairs.join(
                child_cubes.withColumnRenamed("cube", cube_col), "whole"
            )

    # Compare only the points within range of the other cube's bounding box. The semi-join stops at the first match.
    def get_candidate_points(cube_col: str, other_cube_col: str) -> DataFrame:
        indexed_points = _assign_cube(points, "point", cube_side).selectExpr(
            f"array({', '.join(CUBE_KEYS)}) AS at", "point"
        )
        cube_points = pairs.selectExpr(
            "*", f"{cube_col}.at", "near.at || far.at AS pair"
        ).join(indexed_points, "at")
        return cube_points.filter(
            _within_distance_sql("point", "point", other_cube_col, radius_km)
        )

    far_points = get_candidate_points("far", "near").selectExpr(
        "pair AS other_pair", "point AS partner"
    )
    join_condition = F.expr("pair = other_pair") & within_km(
        "point", "partner", radius_km
    )
    edges.append(
        get_candidate_points("near", "far")
        .join(far_points.hint("merge"), join_condition, "semi")
        .select(*edge_cols)
    )
    return reduce(DataFrame.union, edges).distinct()


def _summarize_cubes(points: DataFrame, cube_side: float) -> DataFrame:
    """Return each occupied ``cube``: its coordinates (``at``), point count (``size``), ``probe`` point and bounding box."""
    min_corner, max_corner = (
        ", ".join(f"{agg}(point.{axis}) AS {axis}" for axis in AXES)
        for agg in ("min", "max")
    )
    cube_expr = f"""struct(array({', '.join(CUBE_KEYS)}) AS at, count(*) AS size, min(point) AS probe,
                      struct({min_corner}) AS least, struct({max_corner}) AS most)"""
    return summarize(
        _assign_cube(points, "point", cube_side), ["node", *CUBE_KEYS], cube=cube_expr
    )


def _within_distance_sql(least: str, most: str, cube: str, radius_km: float) -> str:
    """Build a SQL predicate for whether the box between two corners is within ``radius_km`` of a cube's bounding box."""
    squared_gaps = [
        f"pow(greatest({cube}.least.{a} - {most}.{a}, {least}.{a} - {cube}.most.{a}, 0), 2)"
        for a in AXES
    ]
    return f"sqrt({' + '.join(squared_gaps)}) <= {double(chord_length(radius_km) + DISTANCE_TOLERANCE)}"
