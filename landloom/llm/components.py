"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from landloom.llm.narrow_tables import MaterializedTable
from landloom.operators.relational import join_lookup, summarize


def star_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the edges ``(a, b)`` as ``(node, component)`` rows.

    Each component is identified by its smallest node, which gets no row of its own. The two steps alternate until
    neither changes an edge and every component is a star. Neighbour lists are never collected: minima are aggregated
    map-side and joined back, so high-degree nodes do not skew the aggregation. Each step is materialized to the shared
    scratch directory. Self-loops, duplicate edges and edges with a null endpoint do not affect the result.
    """
    graph = MaterializedTable(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    steps = cycle([_large_star, _small_star])
    stable_steps = 0
    while graph.size and stable_steps < 2:
        graph, previous = (
            MaterializedTable(
                next(steps)(graph.rows.select("high", "low")), moved="bool_or(moved)"
            ),
            graph,
        )
        previous.release()
        stable_steps = 0 if graph.measures["moved"] else stable_steps + 1
    return graph.rows.selectExpr("high AS node", "low AS component")


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(graph, ["high"], least="min(low)").toDF("low", "least")
    joined = join_lookup(graph, min_neighbours, ["low"], "left")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(graph, summarize(graph, ["high"], least="min(low)"), ["high"])
    edges = joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )
    return summarize(edges, ["high", "low"], moved="bool_or(moved)")
