"""Exact nearest-neighbour search from cells to labelled samples in feature space, without a cross join.

A subset of the samples serves as pivots that partition feature space into Voronoi regions. Each query vector searches
its home region first. The resulting distance is an upper bound that prunes the regions that cannot hold a closer sample.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.literals import double
from landloom.functions.spectral import FEATURES
from landloom.kernels.neighbours import (
    as_matrix,
    assign_home_regions,
    nearest_samples,
    find_candidate_regions,
)
from landloom.operators.relational import (
    first_row,
    join_lookup,
    repartition_evenly,
    summarize,
)
from landloom.sources.scratch import materialize, materialize_measured

SAMPLES_PER_REGION = 2000
MAX_REGIONS = 8192
# A region with more samples or query vectors than this is split across multiple tasks.
ROWS_PER_TASK = 20_000
# Distances below this threshold are floating-point error and are reported as 0.
MIN_DISTANCE = 1e-9

_NEAREST_SAMPLE_ORDER = "distance, sample.point_id NULLS LAST, sample.class_id"


def find_nearest_samples(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the ``point_id``, ``class_id`` and ``distance`` of the nearest sample for each cell.

    Cells must have all features. Distances are Euclidean, with each feature scaled by its standard deviation over the
    samples; constant features are ignored. Ties are broken by lowest id, then lowest class. If there are no samples,
    all three columns are null.
    """
    samples, stats = materialize_measured(
        samples.select("point_id", "class_id", *FEATURES),
        size="count(*)",
        **{
            f"scale_{name}": f"IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
            for name in FEATURES
        },
    )
    if not stats["size"]:
        null_columns = (
            "bigint(NULL) AS point_id",
            "bigint(NULL) AS class_id",
            "double(NULL) AS distance",
        )
        return cells.selectExpr("px", "py", *null_columns)
    scaled_features = [
        f"{name} * {double(stats[f'scale_{name}'])} + 0" for name in FEATURES
    ]
    vector_expr = f"array({', '.join(scaled_features)}) AS vector"
    candidates = samples.selectExpr(
        vector_expr, "struct(point_id, class_id) AS sample", "0 AS distance"
    )
    candidates = first_row(candidates, ["vector"], _NEAREST_SAMPLE_ORDER).drop(
        "distance"
    )
    region_count = min(math.ceil(stats["size"] / SAMPLES_PER_REGION), MAX_REGIONS)
    pivots = as_matrix(
        candidates.orderBy(F.xxhash64("vector")).limit(region_count).toArrow()["vector"]
    )

    @F.arrow_udf("bigint")
    def home_region_udf(vectors: pa.Array) -> pa.Array:
        return assign_home_regions(as_matrix(vectors), pivots)

    @F.arrow_udf("array<bigint>")
    def candidate_regions_udf(
        vectors: pa.Array, home_regions: pa.Array, max_distances: pa.Array
    ) -> pa.Array:
        return find_candidate_regions(
            as_matrix(vectors),
            home_regions.to_numpy(),
            max_distances.to_numpy(),
            pivots,
        )

    candidates = materialize(candidates.withColumn("region", home_region_udf("vector")))
    cells = materialize(cells.selectExpr("px", "py", vector_expr))
    queries = (
        cells.select("vector").distinct().withColumn("home", home_region_udf("vector"))
    )
    home_matches = materialize(
        _search_regions(queries.selectExpr("*", "home AS region"), candidates)
    )
    expanded_queries = home_matches.select(
        "vector",
        "home",
        F.explode(candidate_regions_udf("vector", "home", "distance")).alias("region"),
    )
    nearest = first_row(
        home_matches.unionByName(_search_regions(expanded_queries, candidates)),
        ["vector"],
        _NEAREST_SAMPLE_ORDER,
    )
    distance_expr = f"IF(distance < {double(MIN_DISTANCE)}, 0, distance) AS distance"
    return join_lookup(cells, nearest, ["vector"]).selectExpr(
        "px", "py", "sample.*", distance_expr
    )


def _search_regions(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest sample for each query vector across the regions it is assigned to."""
    queries = materialize(queries)
    query_salt_counts, candidate_salt_counts = (
        summarize(df, ["region"], **{name: f"ceil(count(*) / {ROWS_PER_TASK})"})
        for df, name in ((queries, "lanes"), (candidates, "parts"))
    )
    # Safe to broadcast: one row per region, so at most MAX_REGIONS rows.
    salt_counts = F.broadcast(query_salt_counts.join(candidate_salt_counts, "region"))
    group_keys = ["region", "lane", "part"]

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        salt_exprs = (
            f"pmod(xxhash64(vector), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return repartition_evenly(
            df.join(salt_counts, "region").selectExpr(*df.columns, *salt_exprs),
            *group_keys,
        ).groupBy(*group_keys)

    cogrouped = salt_and_group(queries, "lane", "part").cogroup(
        salt_and_group(candidates, "part", "lane")
    )
    schema = "vector array<double>, home bigint, sample struct<point_id: bigint, class_id: bigint>, distance double"
    return first_row(
        cogrouped.applyInArrow(nearest_samples, schema),
        ["vector"],
        _NEAREST_SAMPLE_ORDER,
    )
