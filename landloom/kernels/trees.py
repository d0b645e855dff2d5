"""Vectorized decision tree traversal that advances a whole batch of rows one level at a time."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each node stores a feature, a threshold, two children, a vote, a flag and, until it is linked, an ID.
NODE_BYTES = 8 * 6 + 1
# Number of (row, tree) traversals per batch, sized to stay in the CPU cache.
WALKS_PER_STEP = 1 << 15
LEVELS_PER_SWEEP = 3
# Nodes with more rows than this split them in bulk. That path has no cycle detection, so its depth is capped.
CROWDED_ROWS = 2000
MAX_DENSE_DEPTH = 64

_REBUILT_ARRAYS = ("_feature", "_threshold", "_next")


class Trees:
    """Flat-array representation of the forests in a node table, sorted by version, tree and node.

    Traversal starts at a tree's lowest node ID and goes left when the feature value is at most the threshold. It casts
    no vote if it hits a dangling reference, enters a cycle or ends on an unknown class.
    """

    def __init__(
        self, nodes: pa.Table, features: Sequence[str], class_ids: Sequence[int]
    ):
        nodes = nodes.sort_by(
            [(name, "ascending") for name in ("model_version", "tree_index", "node_id")]
        )
        self.versions = pc.unique(nodes["model_version"]).to_pylist()
        self.feature_count = len(features)
        self.class_count = len(class_ids)
        self.size = nodes.num_rows

        forest = _lookup_indices(nodes["model_version"], self.versions)
        tree_index = nodes["tree_index"].to_numpy()
        is_root = np.diff(forest, prepend=-1) != 0
        is_root[1:] |= tree_index[1:] != tree_index[:-1]
        self._roots = np.flatnonzero(is_root)
        self._forest, self._tree_index = forest[self._roots], tree_index[self._roots]

        tree = np.cumsum(is_root)
        ids = np.unique(nodes["node_id"].to_numpy())
        node_keys, *child_keys = (
            tree * (ids.size + 1) + _lookup_indices(nodes[name], ids)
            for name in ("node_id", "right_id", "left_id")
        )
        # Append a sentinel node where invalid traversals end. Terminal nodes point to themselves.
        feature = np.append(_lookup_indices(nodes["feature"], features), -1)
        children = np.stack(
            [
                np.append(_lookup_indices(pa.array(keys), node_keys), -1)
                for keys in child_keys
            ],
            axis=1,
        )
        self._threshold = np.append(nodes["threshold"].to_numpy(), 0.0)
        # Comparisons with a missing threshold are always false, so point both branches at the right child.
        children[:, 1] = np.where(np.isnan(self._threshold), *children.T)
        self._ends = feature < 0
        self._next = np.where(
            self._ends[:, None],
            np.arange(feature.size)[:, None],
            children % feature.size,
        ).ravel()
        self._feature = np.maximum(feature, 0)
        self._vote = np.append(
            np.where(
                nodes["feature"].is_null(),
                _lookup_indices(nodes["class_id"], class_ids),
                -1,
            ),
            -1,
        )

    def pack(self) -> bytes:
        """Serialize each feature's distinct thresholds and the compressed node arrays for :class:`PackedTrees`."""
        is_split = ~self._ends & ~np.isnan(self._threshold)
        cuts = []
        cut_idx = np.zeros(self.size + 1, np.int32)
        for feature in range(self.feature_count):
            feature_nodes = np.flatnonzero(is_split & (self._feature == feature))
            thresholds, inverse = np.unique(
                self._threshold[feature_nodes], return_inverse=True
            )
            cut_idx[feature_nodes] = 1 + sum(map(len, cuts)) + inverse
            cuts.append(thresholds)
        # The cut index determines the feature. Child pointers are delta-encoded because the deltas mostly repeat.
        deltas = np.diff(self._next.reshape(-1, 2)[~self._ends], axis=0, prepend=0)
        cut_idx = cut_idx.astype(np.min_scalar_type(cut_idx.max()))
        vote = self._vote.astype(np.min_scalar_type(~self.class_count))
        state = pickle.dumps(
            (
                cut_idx,
                deltas,
                vars(self) | {"_vote": vote, **dict.fromkeys(_REBUILT_ARRAYS)},
            )
        )
        return pickle.dumps(
            (cuts, len(state), pa.compress(state, "zstd", asbytes=True))
        )

    @classmethod
    def unpack(
        cls, packed: bytes, cuts: Sequence[np.ndarray], rank_type: np.dtype
    ) -> Trees:
        """Deserialize already-linked trees, replacing each threshold with its rank among the feature's ``cuts``."""
        tree_cuts, size, state = pickle.loads(packed)
        trees = cls.__new__(cls)
        cut_idx, deltas, attributes = pickle.loads(pa.decompress(state, size, "zstd"))
        vars(trees).update(attributes)
        trees._feature = np.repeat(
            [0, *range(len(tree_cuts))], [1, *map(len, tree_cuts)]
        ).take(cut_idx)
        trees._threshold = (
            np.concatenate([[0], *map(np.searchsorted, cuts, tree_cuts)])
            .astype(rank_type)
            .take(cut_idx)
        )
        trees._next = np.arange(cut_idx.size).repeat(2)
        trees._next.reshape(-1, 2)[np.flatnonzero(~trees._ends)] = deltas.cumsum(axis=0)
        return trees

    def count_votes(self, values: np.ndarray) -> np.ndarray:
        """Count votes by row, forest and class for a feature matrix. Rows containing NaN get no votes."""
        slots = self.class_count + 1
        votes = np.zeros((len(values), len(self.versions), slots), np.int32)
        for rows, leaves in self.walk(values):
            vote_idx = (
                (np.arange(len(leaves))[:, None] * len(self.versions) + self._forest)
                * slots
                + self._vote[leaves]
                + 1
            )
            votes[rows] = np.bincount(
                vote_idx.ravel(), minlength=votes[rows].size
            ).reshape(votes[rows].shape)
        votes[np.isnan(values).any(axis=1)] = 0
        return votes[:, :, 1:]

    def walk(self, values: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and its leaf indices by row and tree. The index is ``size`` if no leaf is found."""
        batch_size = max(1, WALKS_PER_STEP // max(1, self._roots.size))
        for start in range(0, len(values), batch_size):
            rows = slice(start, start + batch_size)
            n_rows = len(values[rows])
            n_trees = self._roots.size
            leaves = self._descend(
                values[rows],
                np.repeat(np.arange(n_rows), n_trees),
                np.tile(self._roots, n_rows),
            )
            yield rows, leaves.reshape(n_rows, n_trees)

    def walk_single(self, values: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Like :meth:`walk`, but for a single tree and many rows. ``columns`` is a transposed copy of ``values``.

        Most rows share most of their decision path. Large nodes compare one column against one threshold, so only
        rows that reach small nodes need per-row node lookups.
        """
        stack = [(self._roots.item(), np.arange(len(values)), 0)]
        nodes = []
        row_groups = []
        while stack:
            node, rows, depth = stack.pop()
            if (
                rows.size <= CROWDED_ROWS
                or depth == MAX_DENSE_DEPTH
                or self._ends[node]
            ):
                nodes.append(node)
                row_groups.append(rows)
            else:
                goes_left = (
                    columns[self._feature[node]].take(rows) <= self._threshold[node]
                )
                stack.append(
                    (self._next.item(2 * node), rows.compress(~goes_left), depth + 1)
                )
                stack.append(
                    (self._next.item(2 * node + 1), rows.compress(goes_left), depth + 1)
                )
        rows = np.concatenate(row_groups)
        start_nodes = np.repeat(nodes, [group.size for group in row_groups])
        leaves = np.empty_like(start_nodes)
        for start in range(0, rows.size, WALKS_PER_STEP):
            batch = slice(start, start + WALKS_PER_STEP)
            leaves[rows[batch]] = self._descend(values, rows[batch], start_nodes[batch])
        return leaves

    def votes_at(self, node_idx: np.ndarray) -> np.ndarray:
        """Return the class index predicted by each given node, or -1 if it casts no vote."""
        return self._vote.take(node_idx)

    def by_tree(self, node_counts: np.ndarray) -> pa.RecordBatch:
        """Group per-node counts into one row per tree. ``arrivals`` holds the compressed counts in node ID order."""
        chunks = (
            node_counts[start:end].astype("<i8")
            for start, end in zip(self._roots, [*self._roots[1:], self.size])
        )
        return pa.record_batch(
            {
                "model_version": pa.array(self.versions, pa.string()).take(
                    self._forest
                ),
                "tree_index": self._tree_index,
                "arrivals": pa.array(
                    [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks],
                    pa.binary(),
                ),
            }
        )

    def _descend(
        self, values: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the terminal node that each row reaches, starting from the corresponding entry in ``nodes``."""
        flat_values = values.ravel()
        row_start = rows * values.shape[1]
        traversal_idx = np.arange(nodes.size)
        leaves = np.empty_like(nodes)
        checkpoint = nodes
        sweeps = 0
        while nodes.size:
            for _ in range(LEVELS_PER_SWEEP):
                goes_left = flat_values.take(
                    row_start + self._feature.take(nodes)
                ) <= self._threshold.take(nodes)
                nodes = self._next.take(2 * nodes + goes_left)
            is_terminal = self._ends.take(nodes)
            leaves[traversal_idx] = np.where(is_terminal, nodes, self.size)
            # Revisiting the checkpoint indicates a cycle. It advances after 1, 2, 4, ... sweeps (Brent 1980).
            active = np.flatnonzero(~is_terminal & (nodes != checkpoint))
            sweeps += 1
            traversal_idx = traversal_idx.take(active)
            row_start = row_start.take(active)
            nodes = nodes.take(active)
            checkpoint = nodes if sweeps.bit_count() == 1 else checkpoint.take(active)
        return leaves


class PackedTrees:
    """Individually packed trees that are unpacked one at a time and evaluated on large batches of rows.

    Traversal is memory-bound, so each value is replaced by its rank among the trees' thresholds. The rank follows the
    same decision path and usually fits in a byte. Similar rows are also sorted together for cache locality.
    """

    def __init__(self, packed: Sequence[bytes]):
        self._packed = packed
        self._cuts = [
            np.unique(np.concatenate(cuts))
            for cuts in zip(*(pickle.loads(tree)[0] for tree in packed))
        ]

    def count_votes(
        self, values: np.ndarray, versions: Sequence[str], class_count: int
    ) -> np.ndarray:
        """Count votes by row, version and class for a feature matrix. Rows containing NaN get no votes."""
        order, ranks = self._ranked(values)
        votes = np.zeros((len(versions), class_count, len(values)), np.int32)
        for tree, leaves in self._walk(ranks):
            predictions = tree.votes_at(leaves)
            for class_idx, class_votes in enumerate(
                votes[versions.index(tree.versions[0])]
            ):
                class_votes += predictions == class_idx
        votes = votes.transpose(2, 0, 1)[order.argsort()]
        votes[np.isnan(values).any(axis=1)] = 0
        return votes

    def count_arrivals(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the number of rows that end at each node, in the format of :meth:`Trees.by_tree`."""
        for tree, leaves in self._walk(self._ranked(values)[1]):
            yield tree.by_tree(np.bincount(leaves, minlength=tree.size))

    def _ranked(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort rows by their ranks, coarsened to four buckets per feature. Return the order and the sorted ranks."""
        max_rank = max(map(len, self._cuts))
        columns = np.array(
            list(map(np.searchsorted, self._cuts, values.T)),
            np.min_scalar_type(max_rank),
        )
        order = np.lexsort(columns // (max_rank // 4 + 1))
        return order, np.ascontiguousarray(columns.T[order])

    def _walk(self, ranks: np.ndarray) -> Iterator[tuple[Trees, np.ndarray]]:
        columns = ranks.T.copy()
        for packed in self._packed:
            tree = Trees.unpack(packed, self._cuts, ranks.dtype)
            yield tree, tree.walk_single(ranks, columns)


def with_depth_and_support(tree: pa.Table, counts: pa.Table) -> pa.Table:
    """Add ``depth`` and ``support`` (total ``arrivals`` in the node's subtree) to the nodes of a valid tree."""
    tree = tree.sort_by("node_id")
    ids = tree["node_id"].to_numpy()
    left, right = (_lookup_indices(tree[side], ids) for side in ("left_id", "right_id"))
    depth = np.zeros(len(tree), np.int32)
    support = np.zeros(len(tree), np.int64)
    for packed_counts in counts["arrivals"]:
        support += np.frombuffer(
            pa.decompress(packed_counts.as_buffer(), support.nbytes, "zstd"), "<i8"
        )
    # For duplicate node IDs, traversal ends at the first occurrence.
    support = support[ids.searchsorted(ids)]
    levels, level = [], np.array([0])
    while (splits := level[left[level] >= 0]).size:
        levels.append(splits)
        level = np.concatenate([left[splits], right[splits]])
        depth[level] = len(levels)
    for splits in reversed(levels):
        support[splits] = support[left[splits]] + support[right[splits]]
    return tree.append_column("depth", [depth]).append_column("support", [support])


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a matrix, converting nulls to NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns], axis=1
    )


def iter_feature_matrices(
    batches: Iterable[Sequence[pa.Array]], min_rows: int
) -> Iterator[np.ndarray]:
    """Buffer batches and yield a :func:`feature_matrix` once they reach ``min_rows`` rows. The last may be smaller."""
    buffer = []
    for columns in batches:
        buffer.append(feature_matrix(columns))
        if sum(map(len, buffer)) >= min_rows:
            matrix, buffer = np.concatenate(buffer), []
            yield matrix
    if buffer:
        yield np.concatenate(buffer)


def to_nested_lists(values: np.ndarray) -> pa.Array:
    """Convert an n-dimensional array to an Arrow array of nested lists."""
    lists = pa.array(values.ravel())
    for depth in range(values.ndim - 1, 0, -1):
        offsets = np.arange(np.prod(values.shape[:depth]) + 1) * values.shape[depth]
        lists = pa.ListArray.from_arrays(offsets, lists)
    return lists


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, value_set: Sequence
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, pa.array(value_set, values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
