"""Test the general-purpose operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from landloom.functions.geometry import make_box
from landloom.functions.sphere import EARTH_RADIUS_KM, make_position
from landloom.operators import proximity, relational
from landloom.operators.box_join import join_overlapping
from landloom.operators.components import connected_components
from landloom.operators.medians import (
    compute_large_group_medians,
    compute_small_group_medians,
)
from landloom.operators.relational import join_lookup, summarize, with_previous_value
from landloom.sources.namespace import create_literal_df
from tests.support import (
    find_connected_components,
    get_query_plan,
    session_settings,
    collect_sorted_tuples,
)


def haversine_km(point_a, point_b):
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def random_positions(rng, count):
    """Generate positions in and around a dense cluster, across the antimeridian and near a pole, plus duplicates."""
    regions = [
        (100.5, 14.0, 0.004, 0.004),
        (100.5, 14.0, 0.5, 0.5),
        (180, -16, 0.4, 0.4),
        (0, 89.7, 180, 0.3),
    ]
    positions = [
        (
            (lon + rng.uniform(-width, width) + 180) % 360 - 180,
            lat + rng.uniform(-height, height),
        )
        for lon, lat, width, height in rng.choices(regions, k=count)
    ]
    return positions + positions[:10]


def make_positions_df(spark, points, col_name):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = create_literal_df(spark, rows, f"{col_name}_id int, lon double, lat double")
    return df.select(f"{col_name}_id", make_position("lon", "lat").alias(col_name))


def test_finds_connected_components_across_many_blocks(spark):
    rng = random.Random(5)
    node_ids = rng.sample(range(-(10**12), 10**12), 900)
    index_pairs = [
        (n, n + rng.choice((1, 1, 2)))
        for n in range(898)
        if n < 600 or rng.random() < 0.7
    ] + [(3, 3)]
    edges = [(node_ids[a], node_ids[b], [a // 4 - 100, 0]) for a, b in index_pairs]
    adjacency = defaultdict(set)
    for a, b, _ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    expected = sorted(
        (node, min(component))
        for component in find_connected_components(adjacency, adjacency.get)
        for node in component
    )
    assert (
        collect_sorted_tuples(
            connected_components(
                create_literal_df(spark, edges, "a long, b long, block array<int>")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_rows", [relational.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_box_join_returns_each_overlap_once_for_all_box_sizes(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(6)

    def make_random_boxes(col_name):
        corners = [
            (rng.randrange(-40, 40) / 64, rng.randrange(-40, 40) / 64)
            for _ in range(150)
        ]
        sizes = (0, 1 / 64, 1 / 16, 0.3, 2, 500)
        boxes = [
            (n, x, y, x + rng.choice(sizes), y + rng.choice(sizes[:4]))
            for n, (x, y) in enumerate(corners)
        ]
        df = create_literal_df(
            spark, boxes, f"{col_name}_id int, w double, s double, e double, n double"
        )
        return boxes, df.select(
            f"{col_name}_id", make_box("w", "s", "e", "n").alias(col_name)
        )

    (left_boxes, left_df), (right_boxes, right_df) = make_random_boxes(
        "a"
    ), make_random_boxes("b")
    expected = [
        (a, b)
        for a, aw, as_, ae, an in left_boxes
        for b, bw, bs, be, bn in right_boxes
        if aw <= be and bw <= ae and as_ <= bn and bs <= an
    ]
    assert (
        collect_sorted_tuples(
            join_overlapping(left_df, "a", right_df, "b", 1 / 256), "a_id", "b_id"
        )
        == expected
    )


@pytest.fixture(params=["direct", "narrowed"])
def narrowing(request, monkeypatch):
    if request.param == "narrowed":
        monkeypatch.setattr(proximity, "FEW_PAIRS", -math.inf)


def test_sum_within_radius_matches_brute_force_globally(spark, monkeypatch, narrowing):
    monkeypatch.setattr(proximity, "MAX_NARROWINGS", 2)
    points = random_positions(random.Random(7), 300)
    sites = random_positions(random.Random(8), 100)
    weighted_df = make_positions_df(spark, points, "a").selectExpr("*", "1 AS n")
    result_df = proximity.sum_within_radius(
        weighted_df, "a", make_positions_df(spark, sites, "b"), "b", 12, ["a_id"], ["n"]
    )
    expected = [
        (a, *site, 1)
        for a, point in enumerate(points)
        for site in set(sites)
        if haversine_km(point, site) <= 12
    ]
    assert collect_sorted_tuples(result_df, "a_id", "b.lon", "b.lat", "n") == sorted(
        expected
    )


def test_nearest_site_matches_brute_force_globally(spark, narrowing):
    points = random_positions(random.Random(9), 400)
    sites = random_positions(random.Random(10), 300)

    def find_nearest_site(point):
        distance, site = min(
            (haversine_km(point, site), n) for n, site in enumerate(sites)
        )
        return site if distance <= 8 else None

    result_df = proximity.join_nearest_site(
        make_positions_df(spark, points, "a"),
        "a",
        make_positions_df(spark, sites, "b"),
        "b",
        8,
        "b_id",
    )
    assert collect_sorted_tuples(result_df, "a_id", "b_id") == [
        (n, find_nearest_site(point)) for n, point in enumerate(points)
    ]


def test_distance_clusters_match_connected_components(spark, monkeypatch):
    monkeypatch.setattr(proximity, "CUBES_PER_BLOCK", 8)
    points = random_positions(random.Random(11), 500)
    clusters = defaultdict(set)
    for row in proximity.cluster_by_distance(
        make_positions_df(spark, points, "a"), "a", 7
    ).collect():
        clusters[row.cluster].add(row.a_id)
    point_ids = range(len(points))
    expected = find_connected_components(
        point_ids,
        lambda n: [m for m in point_ids if haversine_km(points[n], points[m]) <= 7],
    )
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("gap_km", [6.95, 7.001])
def test_prunes_candidate_pairs_between_dense_clusters(spark, monkeypatch, gap_km):
    monkeypatch.setattr(proximity, "PAIRS_PER_CUBE_PAIR", 50)
    rng = random.Random(5)
    km_per_degree = haversine_km((0, 0), (1, 0))
    max_pair_counts = []
    angles = [rng.uniform(0, math.tau) for _ in range(1200)]
    offset_km = (gap_km + 2) / math.sqrt(2)
    points_km = [
        (math.cos(angle) + n % 2 * offset_km, math.sin(angle) + n % 2 * offset_km)
        for n, angle in enumerate(angles)
    ]
    points = [(x / km_per_degree, y / km_per_degree) for x, y in points_km]

    def materialize_spy(df, materialize=proximity.materialize_measured, **aggregates):
        materialized_df, metrics = materialize(df, **aggregates)
        max_pair_counts.append(metrics["most"])
        return materialized_df, metrics

    monkeypatch.setattr(proximity, "materialize_measured", materialize_spy)
    cluster_count = (
        proximity.cluster_by_distance(make_positions_df(spark, points, "a"), "a", 7)
        .select("cluster")
        .distinct()
        .count()
    )
    assert cluster_count == (
        1
        if min(haversine_km(a, b) for a in points[::2] for b in points[1::2]) <= 7
        else 2
    )
    assert (
        cluster_count == 1 + (gap_km > 7)
        and max_pair_counts[0] > 5000
        and max_pair_counts[-1] <= 50
    )


def test_small_group_medians_skip_nulls_and_average_middle_values(spark):
    values = [(1, v) for v in (10, 1, None, 3, 2)] + [
        (2, None),
        (3, 2**31 - 1),
        (3, 2**31 - 1),
        (4, -5),
    ]
    result_df = compute_small_group_medians(
        create_literal_df(spark, values, "k int, v int"), ["k"], ["v"], n="count(*)"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 5, 2.5),
        (2, 1, None),
        (3, 2, 2**31 - 1),
        (4, 1, -5),
    ]


def test_large_group_medians_are_exact_for_edge_case_distributions(spark):
    rng = random.Random(12)
    groups = {
        "wide": [rng.lognormvariate(0, 9) for _ in range(20_001)],
        "two far halves": [rng.random() + 1e9 * (n % 2) for n in range(20_000)],
        "mostly copies": [7.0] * 9_000 + [rng.uniform(0, 14) for _ in range(3_000)],
        "just above the sketch": [rng.random() for _ in range(1_002)],
        "pair": [1.0, 4.0],
        None: [3.0],
    }
    df = create_literal_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v double",
    )
    result_df = compute_large_group_medians(df.repartition(5), ["k"], ["v"])
    assert dict(result_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_previous_value_crosses_bucket_boundaries(spark):
    times = {
        key: sorted(random.Random(key).sample(range(-99, 99), count))
        for key, count in enumerate((1, 15, 150))
    }
    df = create_literal_df(
        spark, [(key, time) for key in times for time in times[key]], "k int, t int"
    )
    expected = [
        (key, time, previous)
        for key in times
        for time, previous in zip(times[key], [None, *times[key]])
    ]
    assert (
        collect_sorted_tuples(with_previous_value(df, ["k"], "t", "floor(t / 10)", "t"))
        == expected
    )


def test_joining_aggregate_back_uses_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
            "id", "IF(id % 20 = 0, id, NULL) AS k"
        )
        joined_df = join_lookup(
            skewed_df, summarize(skewed_df, ["k"], n="count(*)"), ["k"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_query_plan(joined_df)
