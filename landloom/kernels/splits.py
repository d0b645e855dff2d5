"""Gini split finding on binned rows, for a single block of rows or a few subtrees of bounded size.

A node key packs the tree index into the high bits and the node ID into the low bits. The root is 0 and the children of
``n`` are ``2n + 1`` and ``2n + 2``, so subtrees grown in different tasks need no renumbering.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
# Above this many histogram cells per row, sorting finds the non-empty cells faster than a boolean mask.
MAX_CELLS_PER_ROW = 32
# Above this many rows per class and bin, a node's histogram is faster to build separately than in a batch of nodes.
CROWDED_ROWS_PER_CELL = 3

# Sorted cell indices (``node * bins + bin``, at least one per node) and their weights, indexed by class and cell.
Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeParams:
    """Training parameters for a set of trees. Random choices depend only on the seed and a key, not on the task."""

    seed: int
    trees: Sequence[int]
    bag_fraction: float
    max_depth: int
    features_per_split: int
    features: int
    bins: int
    classes: int

    @property
    def record(self) -> np.dtype:
        return record_dtype(self.features, self.bins, self.classes)

    def tried(self, keys: np.ndarray) -> np.ndarray:
        """Return the candidate split features, indexed by candidate and node."""
        node_seeds = _splitmix64(
            keys.astype(np.uint64) ^ _splitmix64(np.array([self.seed], np.uint64))
        )
        order = _splitmix64(
            node_seeds[:, None] + np.arange(self.features, dtype=np.uint64)
        ).argsort(axis=1)
        return np.ascontiguousarray(order[:, : self.features_per_split].T)


def record_dtype(features: int, bins: int, classes: int) -> np.dtype:
    """Return the dtype of a binned row. The weight is the row's duplicate count or its bootstrap count for a tree."""
    bin_type = np.min_scalar_type(bins - 1)
    label_type = np.min_scalar_type(classes - 1)
    return np.dtype(
        [("bins", bin_type, (features,)), ("label", label_type), ("weight", np.uint32)]
    )


def ancestors(key: int) -> Iterator[int]:
    """Yield the keys of a node's ancestors, from its parent to the root."""
    while node_id := key & ID_MASK:
        key += (node_id - 1) // 2 - node_id
        yield key


def children(key: int | np.ndarray) -> tuple:
    """Return the keys of the left and right children."""
    left = key + (key & ID_MASK) + 1
    return left, left + 1


def quantile_thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints of consecutive distinct values. With more than ``bins`` values, keep only the quantile cuts."""
    values, counts = np.unique(sample, return_counts=True)
    cut_idx = np.arange(values.size - 1)
    if values.size > bins:
        cut_idx = np.unique(
            counts.cumsum()
            .searchsorted(np.arange(1, bins) * sample.size / bins)
            .clip(max=cut_idx[-1])
        )
    return values[cut_idx] / 2 + values[cut_idx + 1] / 2


def draw(rule: TreeParams, block: int, rows: np.ndarray) -> Iterator[bytes]:
    """Yield each tree's Poisson bootstrap counts for a block: an item-size byte followed by the compressed counts."""
    rates = rule.bag_fraction * rows["weight"]
    for tree in rule.trees:
        weights = np.random.default_rng([rule.seed, tree, block]).poisson(rates)
        weights = weights.astype(np.min_scalar_type(weights.max()))
        yield bytes([weights.itemsize]) + pa.compress(weights, "zstd", asbytes=True)


def route_sampled_rows(
    rule: TreeParams,
    rows: np.ndarray,
    draws: Sequence[bytes],
    splits: Mapping[int, tuple[int, int]],
    target_keys: Container[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Route each tree's bootstrap sample (see :func:`draw`) through the splits and yield the rows at target nodes."""
    columns = np.ascontiguousarray(rows["bins"].T)
    for tree, packed_counts in zip(rule.trees, draws, strict=True):
        root, itemsize = tree << ID_BITS, packed_counts[0]
        if root not in target_keys and root not in splits:
            continue
        weights = np.frombuffer(
            pa.decompress(packed_counts[1:], itemsize * len(rows), "zstd"),
            f"u{itemsize}",
        )
        stack = [(root, np.flatnonzero(weights > 0))]
        while stack:
            key, row_idx = stack.pop()
            if key in target_keys:
                sampled_rows = rows.take(row_idx)
                sampled_rows["weight"] = weights.take(row_idx)
                yield key, sampled_rows
            elif key in splits and row_idx.size:
                feature, last_bin = splits[key]
                goes_left = columns[feature].take(row_idx) <= last_bin
                stack += zip(
                    children(key),
                    (row_idx.compress(goes_left), row_idx.compress(~goes_left)),
                )


def class_histogram(
    rule: TreeParams, candidates: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum a node's row weights by candidate feature, class and bin. Histograms are additive across blocks."""
    offsets = rows["label"].astype(np.intp) * rule.bins
    weights = rows["weight"].astype(float)
    counts = [
        np.bincount(offsets + rows["bins"][:, i], weights, rule.classes * rule.bins)
        for i in candidates
    ]
    return np.reshape(counts, (-1, rule.classes, rule.bins))


def find_best_splits(
    rule: TreeParams, keys: np.ndarray, histograms: Iterable[Histogram]
) -> dict[str, np.ndarray]:
    """Find each node's best split from one histogram per candidate. Leaves get ``feature`` -1 and predict ``label``."""
    gains, bins, left_sizes, totals = zip(
        *(_best_split_bins(*histogram, rule.bins) for histogram in histograms)
    )
    best = np.argmax(gains, axis=0), np.arange(keys.size)
    gain = np.where((keys & ID_MASK) < 2**rule.max_depth - 1, np.array(gains)[best], 0)
    return {
        "key": keys,
        "feature": np.where(gain > 0, rule.tried(keys)[best], -1),
        "last_bin": np.where(gain > 0, np.array(bins)[best], 0),
        "label": totals[0].argmax(axis=0),
        "gain": gain,
        "size": totals[0].sum(axis=0),
        "left_size": np.array(left_sizes)[best],
    }


def find_best_splits_from_weights(
    rule: TreeParams, keys: np.ndarray, weights: Sequence[np.ndarray]
) -> dict[str, np.ndarray]:
    """Apply :func:`find_best_splits` to each node's :func:`class_histogram`."""
    cells = np.arange(keys.size * rule.bins)
    return find_best_splits(
        rule, keys, [(cells, counts) for counts in np.concatenate(weights, axis=2)]
    )


def grow_subtrees(
    rule: TreeParams, pieces: Sequence[tuple[int, np.ndarray]]
) -> Iterator[dict[str, np.ndarray]]:
    """Grow subtrees and yield their nodes in batches. ``pieces`` holds all rows of each root, chunked in any order.

    Most rows stay in a few large nodes for most levels. Each large node stores its rows contiguously, which avoids
    per-row lookups of the node, candidate features and histogram cell.
    """
    # A zero-weight placeholder row affects no split and turns a tree with an empty bootstrap sample into a leaf.
    by_key = {key: [np.zeros(1, rule.record)] for key, _ in pieces}
    for key, rows in pieces:
        by_key[key].append(rows)
    nodes = {
        key: np.frombuffer(b"".join(c.tobytes() for c in chunks), rule.record)
        for key, chunks in by_key.items()
    }
    while keys := [
        key
        for key, rows in nodes.items()
        if len(rows) > CROWDED_ROWS_PER_CELL * rule.classes * rule.bins
    ]:
        candidates = zip(keys, rule.tried(np.array(keys)).T)
        level = find_best_splits_from_weights(
            rule,
            np.array(keys),
            [
                class_histogram(rule, features, nodes[key])
                for key, features in candidates
            ],
        )
        yield level
        for key, feature, last_bin in zip(
            keys, level["feature"].tolist(), level["last_bin"].tolist()
        ):
            rows = nodes.pop(key)
            if feature >= 0:
                goes_left = rows["bins"][:, feature] <= last_bin
                nodes.update(
                    zip(
                        children(key),
                        (rows.compress(goes_left), rows.compress(~goes_left)),
                    )
                )
    if nodes:
        yield from _grow_levelwise(rule, nodes)


def _grow_levelwise(
    rule: TreeParams, nodes: Mapping[int, np.ndarray]
) -> Iterator[dict[str, np.ndarray]]:
    """Grow the subtrees of many small nodes together, one level at a time."""
    keys = np.array(list(nodes))
    node = np.repeat(np.arange(keys.size), [len(rows) for rows in nodes.values()])
    bins, labels, weights = (
        np.concatenate([rows[name] for rows in nodes.values()])
        for name in rule.record.names
    )
    bins, labels, weights = bins.ravel(), labels.astype(np.intp), weights.astype(float)
    starts = np.arange(node.size) * rule.features
    while keys.size:
        offsets = node * rule.bins
        candidate_cells = (
            offsets + bins.take(starts + feature.take(node))
            for feature in rule.tried(keys)
        )
        level = find_best_splits(
            rule,
            keys,
            (_histogram(rule, keys.size, c, labels, weights) for c in candidate_cells),
        )
        yield level
        is_split = level["feature"] >= 0
        if not is_split.all():
            active_rows = np.flatnonzero(is_split.take(node))
            node, starts, labels, weights = (
                array.take(active_rows) for array in (node, starts, labels, weights)
            )
        goes_right = bins.take(starts + level["feature"].take(node)) > level[
            "last_bin"
        ].astype(bins.dtype).take(node)
        node = (2 * is_split.cumsum() - 2).take(node) + goes_right
        keys = np.stack(children(keys[is_split]), axis=1).ravel()


def _histogram(
    rule: TreeParams,
    nodes: int,
    cells: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Histogram:
    """Build a sparse histogram, so a small node's cost scales with its row count rather than the number of bins."""
    if nodes * rule.bins > MAX_CELLS_PER_ROW * cells.size:
        occupied, inverse = np.unique(cells, return_inverse=True)
    else:
        is_occupied = np.zeros(nodes * rule.bins, bool)
        ranks = np.empty(nodes * rule.bins, np.int32)
        is_occupied[cells] = True
        occupied = np.flatnonzero(is_occupied)
        ranks[occupied] = np.arange(occupied.size)
        inverse = ranks.take(cells)
    counts = np.bincount(
        labels * occupied.size + inverse, weights, rule.classes * occupied.size
    )
    return occupied, counts.reshape(rule.classes, -1)


def _best_split_bins(
    cells: np.ndarray, counts: np.ndarray, bins: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best weighted impurity decrease, split bin (lowest on ties), left weight and class totals."""
    node = cells // bins
    node_starts = np.flatnonzero(np.diff(node, prepend=-1))
    totals = np.add.reduceat(counts, node_starts, axis=1)
    left = counts.cumsum(axis=1) - (totals.cumsum(axis=1) - totals).take(node, axis=1)
    size = totals.sum(axis=0).take(node)
    left_size = left.sum(axis=0)
    # This formulation gives a gain of exactly 0 when both children have the same class proportions.
    gain = sum(
        (left_count * size - total.take(node) * left_size) ** 2
        for left_count, total in zip(left, totals)
    )
    gain /= np.maximum(left_size * (size - left_size) * size, 1)
    max_gain_idx = np.flatnonzero(
        gain == np.maximum.reduceat(gain, node_starts).take(node)
    )
    best = max_gain_idx[max_gain_idx.searchsorted(node_starts)]
    return gain[best], cells[best] % bins, left_size[best], totals


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
