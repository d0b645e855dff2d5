"""Near-duplicate detection using MinHash (Broder 1997) with LSH banding.

1. Compute a signature for each text, and collapse texts with identical shingle sets into one node.
2. Assign nodes to the same bucket if all their MinHash values in a band match.
3. Compare each node with the pivot (minimum node) of each of its buckets, first by signature and then by full shingle
   set. This is linear in the bucket size and resolves most buckets.
4. If a bucket's non-pivot nodes still span multiple components, find the remaining edges exactly with
   :mod:`landloom.llm.open_buckets`.
5. Compute connected components with the large-star/small-star algorithm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.columns import annotate, column
from landloom.llm.components import star_components
from landloom.llm.kernels.minhash import MinHasher, full_sets
from landloom.llm.open_buckets import merge_components
from landloom.operators.relational import (
    first_row,
    apply_join_hint,
    join_lookup,
    summarize,
    with_columns_evaluated_once,
)
from landloom.sources.scratch import materialize, materialize_measured, release

# Maximum false negative rates of banding and the signature check, for a pair exactly at the similarity threshold.
MAX_BANDING_MISS_RATE = 1e-6
MAX_SIGNATURE_MISS_RATE = 1e-9

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash settings. Texts match if their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and A-Z is lowercased. The band size is derived from the number of ``hashes``.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 200
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )
        if self.banding_miss(1) > MAX_BANDING_MISS_RATE:
            raise ValueError(
                f"{self.hashes} hashes are too few to find links at {self.percent} percent"
            )

    def banding_miss(self, band_rows: int) -> float:
        """Return the probability that two texts at the threshold share no bucket."""
        return (1 - (self.percent / 100) ** band_rows) ** (self.hashes // band_rows)

    @property
    def band_rows(self) -> int:
        """The largest band size within ``MAX_BANDING_MISS_RATE``, which minimizes false positive candidates."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self.banding_miss(rows) <= MAX_BANDING_MISS_RATE
        )

    @property
    def least_agreement(self) -> int:
        """The number of matching MinHash values a pair needs, chosen to stay within ``MAX_SIGNATURE_MISS_RATE``."""
        n, p = self.hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= MAX_SIGNATURE_MISS_RATE for probability in cdf)


def group_near_duplicates(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the document with that id. Every
    edge is verified on the full sets of 64-bit shingle hashes. Bucket sizes are not capped.

    A text shorter than the shingle size yields one shingle. Null or blank texts have no shingles, match nothing and
    are kept. Rows with a null id also match nothing and are kept, with a null ``component_id``. Duplicate rows are
    preserved, and rows that share an id are each clustered by their own text. Empty input produces empty output.
    Other columns are ignored.
    """
    grouped = _assign_components(
        _with_row_key(documents, id_col, text_col).drop("document"), settings
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, even if that row has exact duplicates.

    Rows are returned unchanged. Rows with no words or a null id belong to no group and are always kept.
    """
    keyed = _with_row_key(documents, id_col, text_col)
    grouped = _assign_components(keyed.drop("document"), settings).filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    )
    key_stats = summarize(
        grouped,
        _ROW_KEY,
        copies="count(*)",
        kept="bool_or(keeper = struct(doc_id, text_hash))",
    )
    duplicate_keys, metrics = materialize_measured(
        key_stats.filter("copies > 1 OR NOT kept").drop("copies"),
        size="count(*)",
        repeated="count_if(kept)",
    )
    deduplicated = keyed.join(
        apply_join_hint(duplicate_keys, metrics["size"]), _ROW_KEY, "anti"
    ).select("document")
    if metrics["repeated"]:
        exact_duplicates = keyed.join(
            apply_join_hint(duplicate_keys.filter("kept"), metrics["repeated"]),
            _ROW_KEY,
            "semi",
        )
        deduplicated = deduplicated.union(
            first_row(exact_duplicates, _ROW_KEY, "xxhash64(string(document))").select(
                "document"
            )
        )
    return deduplicated.select("document.*")


def _with_row_key(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = column(text_col).cast("string")
    return documents.select(
        column(id_col).alias("doc_id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
        F.struct("*").alias("document"),
    )


def _assign_components(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's id, text hash, shingle count and ``keeper``, the minimum (id, text hash) in its component."""
    hasher = MinHasher(settings.shingle_words, settings.hashes, settings.seed)
    hashed = annotate(
        texts,
        "n_shingles bigint, digest binary, signature binary",
        hasher,
        F.col("text"),
    )
    sketches = materialize(hashed.drop("text"))
    is_eligible = "n_shingles > 0 AND doc_id IS NOT NULL"
    distinct_sets = summarize(
        sketches.filter(is_eligible),
        ["digest"],
        first="min(struct(doc_id, text_hash, signature))",
    )
    nodes = materialize(
        distinct_sets.selectExpr(
            "digest", "first.*", "monotonically_increasing_id() AS node"
        )
    )

    members = materialize(_shared_buckets(nodes, settings))
    candidates, metrics = materialize_measured(
        nodes.drop("digest").join(members.select("node").distinct(), "node"),
        size="count(*)",
    )
    candidate_texts = texts.join(
        apply_join_hint(candidates.select(*_ROW_KEY, "node"), metrics["size"]), _ROW_KEY
    )
    candidate_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
    shingler = partial(full_sets, settings.shingle_words)
    shingle_sets = materialize(
        annotate(
            candidate_texts, "shingles array<bigint>", shingler, F.col("text")
        ).drop("text")
    )

    initial_components = star_components(
        _match_pivots(members, candidates, shingle_sets, settings)
    )
    components = merge_components(
        members.filter("node != pivot"),
        initial_components,
        shingle_sets,
        settings.percent,
    )
    release(members, candidates, shingle_sets)

    assignments = nodes.join(components, "node", "left").selectExpr(
        "digest",
        "struct(doc_id, text_hash) AS own",
        "coalesce(component, node) AS node",
    )
    representatives = join_lookup(
        assignments, summarize(assignments, ["node"], keeper="min(own)"), ["node"]
    )
    return sketches.join(representatives, "digest", "left").selectExpr(
        *_ROW_KEY,
        "n_shingles",
        f"IF({is_eligible}, keeper, struct(doc_id, text_hash)) AS keeper",
    )


def _shared_buckets(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for buckets with multiple nodes. The pivot is the bucket's minimum node."""
    band_bytes = 2 * settings.band_rows
    num_bands = settings.hashes // settings.band_rows
    banded = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {num_bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
        "node",
    )
    shared_buckets = summarize(
        banded, ["bucket"], pivot="min(node)", size="count(*)"
    ).filter("size > 1")
    return join_lookup(banded, shared_buckets.drop("size"), ["bucket"])


def _match_pivots(
    members: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return edges from node ``a`` to pivot ``b`` that pass both the signature check and the exact Jaccard check.

    Shingle sets are joined only for pairs that pass the signature check.
    """

    def join_endpoints(
        pairs: DataFrame, lookup: DataFrame, value_col: str
    ) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(
                lookup.selectExpr(f"node AS {side}", f"{value_col} AS of_{side}"), side
            )
        return pairs

    candidates = (
        members.filter("node != pivot").selectExpr("node AS a", "pivot AS b").distinct()
    )
    offsets = f"sequence(1, {2 * settings.hashes}, 2)"
    match_count = F.expr(
        f"size(filter({offsets}, at -> substring(of_a, at, 2) = substring(of_b, at, 2)))"
    )
    prefiltered = with_columns_evaluated_once(
        join_endpoints(candidates, signatures, "signature"), agreement=match_count
    )
    prefiltered = prefiltered.filter(f"agreement >= {settings.least_agreement}").select(
        "a", "b"
    )
    overlaps = with_columns_evaluated_once(
        join_endpoints(prefiltered, shingle_sets, "shingles"),
        common=F.size(F.array_intersect("of_a", "of_b")),
    )
    is_similar = (
        f"100L * common >= {settings.percent:d}L * (size(of_a) + size(of_b) - common)"
    )
    return overlaps.filter(is_similar).select("a", "b")
