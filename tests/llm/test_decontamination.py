import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm.decontamination import drop_contaminated, find_benchmark_passages
from landloom.llm.kernels.wu_manber import WORD, PatternTable, Words
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_dicts, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        WORD, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def find_contamination_naive(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@given(st.data(), st.integers(1, 7))
@settings(max_examples=60, deadline=None)
def test_wu_manber_finds_all_occurrences(data, length):
    word_strategy = st.sampled_from(["a", "b", "abcdefghi", "abcdefghj"])
    patterns = data.draw(
        st.sets(
            st.lists(word_strategy, min_size=length, max_size=length).map(tuple),
            min_size=1,
            max_size=6,
        )
    )
    texts = data.draw(
        st.lists(
            st.lists(word_strategy, max_size=40).map(lambda words: words * 4),
            min_size=1,
            max_size=5,
        )
    )
    table = PatternTable([" ".join(pattern).encode() for pattern in patterns], length)
    matches = table.occurrences(Words(pa.array([", ".join(text) for text in texts])))
    positions = (
        (row, start) for row, text in enumerate(texts) for start in range(len(text))
    )
    expected = [
        (row, start)
        for row, start in positions
        if tuple(texts[row][start:][:length]) in patterns
    ]
    assert sorted(match[:2] for match in matches) == expected


@pytest.mark.parametrize("max_table_bytes", [1 << 20, 9000])
def test_passages_match_naive_search_with_single_or_multiple_passes(
    spark, max_table_bytes
):
    rng = Random(1)
    long_texts = [prose(seed, 25) for seed in range(3)]
    items = [
        (2, long_texts[0]),
        (10, long_texts[0]),
        (10, long_texts[1]),
        (None, long_texts[2]),
    ]
    items += [(3, "Two, WORDS"), (4, "àé"), (5, None), (6, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "two words",
        "ÀÉ",
        "é àé",
        "two",
        "words",
        long_texts[0].upper().replace(" ", "_\n"),
    ]
    texts += [
        prose(9, 30_000) + " " + long_texts[1],
        " ".join(long_texts[0].split()[:9]),
        " ".join(long_texts[0].split()[9:18]),
    ]
    texts += [
        f"é {prose(n, 20)} {' '.join(rng.choice(long_texts).split()[n:][:12])} {prose(-n, 5)}"
        for n in range(4, 20)
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, texts, ids=[None, *[7] * (len(texts) - 1)]),
        "N_HIT",
        "passages",
    )

    actual = collect_dicts(
        find_benchmark_passages(
            documents_df,
            create_literal_df(spark, items, ITEM_SCHEMA),
            max_table_bytes=max_table_bytes,
        )
    )

    assert (
        len(actual) == len(texts)
        and "N_HIT" not in actual[0]
        and actual[0]["a.b"] == "extra"
    )
    for row in actual:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == find_contamination_naive(row["text"], items)
        for passage in row["passages"]:
            matched_words = tokenize_words(row["text"])[passage["first_word"] :][
                : passage["n_words"]
            ]
            assert (
                tokenize_words(row["text"][passage["start"] : passage["end"]])
                == matched_words
            )


def test_keeps_clean_documents_unchanged_without_shuffle(spark):
    documents_df = with_clashing_columns(
        make_documents_df(spark, ["one leak here", "clean", None]), "n_hit"
    )
    clean_df = drop_contaminated(
        documents_df, create_literal_df(spark, [(1, "Leak")], ITEM_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns and collect_sorted_tuples(
        clean_df
    ) == collect_sorted_tuples(documents_df.filter("doc_id > 0"))
    assert (
        "Exchange" not in get_query_plan(clean_df)
        and get_query_plan(clean_df).count(") ArrowEvalPython") == 1
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a b"]), create_literal_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        collect_dicts(
            find_benchmark_passages(
                make_documents_df(spark, []),
                create_literal_df(spark, [(1, "a")], ITEM_SCHEMA),
            )
        )
        == []
    )
