"""Unsupervised clustering of cells by their spectral features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.literals import double
from landloom.functions.spectral import FEATURES
from landloom.operators.relational import summarize
from landloom.sources.scratch import materialize_measured

# The fit has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_cells(
    cells: DataFrame, seed: int, cluster_count: int = 8, max_iterations: int = 2**30
) -> DataFrame:
    """Run k-means on standardised features and return each cell's cluster and squared distance to its centroid.

    Cells must have no missing features. K-means always converges eventually, but a ``RuntimeError`` is raised if it
    needs more than ``max_iterations``.
    """
    cells, stats = materialize_measured(
        cells,
        **{f"mean_{name}": f"nvl(avg({name}), 0)" for name in FEATURES},
        **{
            f"scale_{name}": f"IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
            for name in FEATURES
        },
    )
    z_scores = [
        f"({name} - {double(stats[f'mean_{name}'])}) * {double(stats[f'scale_{name}'])}"
        for name in FEATURES
    ]
    standardised = cells.selectExpr(
        "px", "py", f"array({', '.join(z_scores)}) AS scores"
    )
    if not any(stats[f"scale_{name}"] for name in FEATURES):
        return standardised.selectExpr(
            "px", "py", "0 AS cluster_id", "0D AS squared_distance"
        )

    # MLlib's block solver fails when there are fewer distinct cells than clusters.
    kmeans = KMeans(
        k=cluster_count,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=max_iterations + 1,
        solver="row",
    )
    vectors = standardised.withColumn("features", array_to_vector(F.col("scores")))
    model = kmeans.fit(vectors)
    if model.summary.numIter > max_iterations:
        raise RuntimeError(
            f"The clusters did not settle within {max_iterations} iterations."
        )
    clustered = model.transform(vectors).withColumnRenamed("prediction", "cluster_id")
    indices = range(len(FEATURES))
    centroids = summarize(
        clustered,
        ["cluster_id"],
        centre=f"array({', '.join(f'avg(scores[{i}])' for i in indices)})",
    )
    squared_distance = " + ".join(f"pow(scores[{i}] - centre[{i}], 2)" for i in indices)
    # There is one centroid per cluster, so the broadcast has at most cluster_count rows.
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "px", "py", "cluster_id", f"{squared_distance} AS squared_distance"
    )
