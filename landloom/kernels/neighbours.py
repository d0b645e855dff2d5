"""Nearest-neighbour search over feature vectors, and medians over neighbouring stations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PAIRS_PER_BATCH = 1 << 20
# Squared distances are computed with matrix products, so allow this rounding error relative to the squared norms.
ROUNDING_TOLERANCE = 1e-9


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def assign_home_regions(vectors: np.ndarray, pivots: np.ndarray) -> pa.Array:
    """Return the index of each vector's nearest pivot."""
    return pa.array(
        np.concatenate(
            [
                sq_dist.argmin(axis=1)
                for _, sq_dist, _ in _squared_distances(vectors, pivots)
            ]
        )
    )


def find_candidate_regions(
    vectors: np.ndarray, homes: np.ndarray, radii: np.ndarray, pivots: np.ndarray
) -> pa.Array:
    """For each vector, list the other regions whose boundary with its home region is within its search radius."""
    counts, regions = [], []
    batches = zip(
        _squared_distances(vectors, pivots), _squared_distances(pivots[homes], pivots)
    )
    for (batch, sq_dist, tol), (_, pivot_sq_dist, pivot_tol) in batches:
        home = np.arange(len(sq_dist)), homes[batch]
        in_range = (
            sq_dist - sq_dist[home][:, None]
            <= 2 * radii[batch, None] * np.sqrt(pivot_sq_dist + pivot_tol) + tol
        )
        in_range[home] = False
        counts.append(in_range.sum(axis=1))
        regions.append(np.nonzero(in_range)[1])
    return pa.ListArray.from_arrays(
        np.append(0, np.concatenate(counts).cumsum()), np.concatenate(regions)
    )


def nearest_samples(queries: pa.Table, samples: pa.Table) -> pa.Table:
    """Return the nearest ``sample`` and its distance for each query ``vector``, keeping ties within rounding error."""
    query_idx = np.empty(0, np.int64)
    sample_idx = np.empty(0, np.int64)
    distance = np.empty(0)
    if len(queries) and len(samples):
        query_vectors = as_matrix(queries["vector"])
        sample_vectors = as_matrix(samples["vector"])
        nearest_pairs = [
            np.argwhere(sq_dist <= sq_dist.min(axis=1, keepdims=True) + tol)
            + [batch.start, 0]
            for batch, sq_dist, tol in _squared_distances(query_vectors, sample_vectors)
        ]
        query_idx, sample_idx = np.concatenate(nearest_pairs).T
        distance = np.linalg.norm(
            query_vectors[query_idx] - sample_vectors[sample_idx], axis=1
        )
    columns = {
        "vector": queries["vector"].take(query_idx),
        "home": queries["home"].take(query_idx),
    }
    return pa.table(
        {**columns, "sample": samples["sample"].take(sample_idx), "distance": distance}
    )


def neighbour_medians(rows: pa.Table, max_angle: float) -> pa.Table:
    """For each ``is_home`` row, compute the count and median ``value`` of other nearby stations in the same hour.

    Each row has a ``station``, ``lon`` and ``lat``. Neighbouring stations are at most ``max_angle`` radians apart.
    """
    rows = rows.sort_by([("hour", "ascending"), ("value", "ascending")])
    hour, value, is_home = (
        rows[name].to_numpy() for name in ("hour", "value", "is_home")
    )
    _, first_rows, station, _ = np.unique_all(rows["station"].to_numpy())
    lon, lat = (
        np.radians(rows[name].to_numpy()[first_rows]) for name in ("lon", "lat")
    )
    count = np.zeros(len(rows), np.int64)
    median = np.zeros(len(rows))
    for i in np.flatnonzero(is_home[first_rows]):
        haversine = (
            np.sin((lat - lat[i]) / 2) ** 2
            + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        )
        is_neighbour = 2 * np.arcsin(np.sqrt(np.minimum(haversine, 1))) <= max_angle
        is_neighbour[i] = False
        station_rows, neighbour_rows = np.flatnonzero(station == i), np.flatnonzero(
            is_neighbour[station]
        )
        start, end = (
            np.searchsorted(hour[neighbour_rows], hour[station_rows], side)
            for side in ("left", "right")
        )
        count[station_rows], has_data = end - start, end > start
        middle_values = (
            value[neighbour_rows[(start[has_data] + end[has_data] - offset) // 2]]
            for offset in (0, 1)
        )
        median[station_rows[has_data]] = sum(middle / 2 for middle in middle_values)
    columns = {"station": rows["station"], "hour": hour, "value": value, "count": count}
    return pa.table({**columns, "median": pa.array(median, mask=count == 0)}).filter(
        is_home
    )


def _squared_distances(
    vectors: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, squared distances to all targets and rounding tolerance for each batch of vectors."""
    target_sq_norms = (targets**2).sum(axis=1)
    batch_size = max(1, PAIRS_PER_BATCH // len(targets))
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        sq_norms = (vectors[batch] ** 2).sum(axis=1, keepdims=True)
        sq_dist = np.maximum(
            sq_norms - 2 * vectors[batch] @ targets.T + target_sq_norms, 0
        )
        yield batch, sq_dist, ROUNDING_TOLERANCE * (sq_norms + target_sq_norms.max())
