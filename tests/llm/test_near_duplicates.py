from random import Random

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm import open_buckets
from landloom.llm.components import star_components
from landloom.llm.kernels.minhash import MinHasher
from landloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import find_connected_components, collect_sorted_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def cluster_duplicates_naive(sets):
    def get_neighbors(a):
        return [
            b
            for b, other in enumerate(sets)
            if other and 100 * len(sets[a] & other) >= 80 * len(sets[a] | other)
        ]

    return {
        node: min(group)
        for group in find_connected_components(range(len(sets)), get_neighbors)
        for node in group
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"edit{rng.randrange(10**6)}"], ["same"]]
        )
    return " ".join(words)


def test_groups_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(open_buckets, "BLOCK_SHINGLES", 5000)
    rng = Random(3)
    base_text = prose(1, 90)
    shared_prefix = prose(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
    ]
    texts += [apply_random_edits(base_text, rng.randint(1, 5), rng) for _ in range(220)]
    texts += [
        f"{shared_prefix} {prose(100 + n, rng.randint(2, 30))}" for n in range(60)
    ]
    edit_chain = [prose(3, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    long_text = prose(4, 8000)
    boundary_words = [f"w{n}" for n in range(103)]
    texts += [
        *edit_chain,
        long_text,
        apply_random_edits(long_text, 30, rng),
        long_text[:30_000] + prose(5, 4000),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:83]),
        " ".join(boundary_words[21:]),
    ]
    rng.shuffle(texts)

    groups_df = group_near_duplicates(
        with_clashing_columns(make_documents_df(spark, texts), "kept").repartition(3),
        SimilaritySettings(4),
    )

    sets = [shingles(text, 4) for text in texts]
    assert collect_sorted_tuples(groups_df) == [
        (n, len(sets[n]), min_id, n == min_id)
        for n, min_id in sorted(cluster_duplicates_naive(sets).items())
    ]


def test_merge_components_prunes_connected_nodes_early_and_finds_sparse_edges(
    spark, monkeypatch
):
    def sweep_spy(blocked_sets, width, percent):
        minor_node_counts.append(blocked_sets.filter("block < minor").count())
        return original_sweep(blocked_sets, width, percent)

    original_sweep = open_buckets._sweep
    minor_node_counts = []
    for name, value in {
        "BLOCK_SHINGLES": 5000,
        "SWEEP_BLOCKS": 3,
        "_sweep": sweep_spy,
    }.items():
        monkeypatch.setattr(open_buckets, name, value)
    cluster_sets = [[*range(100), 1000 + n] for n in range(400)]
    paired_sets = [
        [*range(70), *range(2000 + 30 * (n // 2), 2030 + 30 * (n // 2)), 5000 + n]
        for n in range(40)
    ]
    shingles_df = create_literal_df(
        spark,
        list(enumerate(cluster_sets + paired_sets)),
        "node bigint, shingles array<bigint>",
    )
    empty_components_df = create_literal_df(spark, [], "node bigint, component bigint")

    components_df = open_buckets.merge_components(
        shingles_df.selectExpr("0L AS bucket", "node"),
        empty_components_df,
        shingles_df,
        80,
    )

    assert collect_sorted_tuples(components_df) == [
        *((n, 0) for n in range(1, 400)),
        *((n + 1, n) for n in range(400, 440, 2)),
    ]
    assert (
        len(minor_node_counts) == 3
        and minor_node_counts[0] == 439
        and max(minor_node_counts[1:]) <= len(paired_sets)
    )


def test_keeps_one_row_per_group_with_duplicate_rows_or_ids(spark):
    a, b, c = (prose(seed, 100) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (2, a + " more"),
        (3, b),
        (3, c),
        (None, a),
        (4, None),
        (4, None),
        (5, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = with_clashing_columns(make_documents_df(spark, texts, ids), "keeper")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_df = make_documents_df(
        spark, [a, b, c, a, None, None, ""], [1, 1, 3, None, 4, 4, 5]
    )
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_tuples(expected_df, "doc_id", "text")


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_tuples(group_near_duplicates(make_documents_df(spark, []))) == []
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    words = [f"w{n}" for n in range(900)]
    _, _, signatures = MinHasher(1, 4000, seed=1)(
        pa.array([" ".join(words[:600]), " ".join(words[300:])])
    )
    first, second = (np.frombuffer(signature, "<u2") for signature in signatures)
    assert np.mean(first == second) == pytest.approx(1 / 3, abs=0.03)


def test_lsh_parameters_are_derived_from_similarity_threshold():
    assert (
        SimilaritySettings().band_rows,
        SimilaritySettings(percent=50).band_rows,
        SimilaritySettings(percent=100).band_rows,
    ) == (5, 2, 200)
    assert 115 < SimilaritySettings().least_agreement < 130
    with pytest.raises(ValueError, match="too few"):
        SimilaritySettings(percent=20, hashes=16)


def test_star_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = Random(5)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 300))]
    edges += [(7, 7), (900, 901), (901, 900), (None, 1)]
    components_df = star_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_tuples(components_df) == [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in (*range(101, 300), 500)),
        (901, 900),
    ]
