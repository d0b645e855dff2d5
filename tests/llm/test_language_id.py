import math
from itertools import pairwise, product

import numpy as np
import pytest

from landloom.llm import queries
from landloom.llm.inputs import read_table
from landloom.llm.kernels.crf import forward_backward
from landloom.llm.language_id import (
    fit_language_tagger,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_dicts, collect_sorted_tuples

# Syllables for three synthetic languages. All three share the word "na".
SYLLABLES = {
    "one": ("na", "ta", "ko", "mi", "ru", "sen"),
    "two": ("na", "schö", "ber", "ung", "ta", "keit"),
    "three": ("na", "да", "нет", "по", "сло"),
}


def generate_language_text(language, seed, num_words):
    return prose(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def tagger(spark):
    langs = [*SYLLABLES] * 60
    texts = [
        generate_language_text(language, seed, 200)
        for seed, language in enumerate(langs)
    ]
    return fit_language_tagger(
        make_documents_df(
            spark, [*texts, None, "123", "unlabelled"], langs=[*langs, "x", "y", None]
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    potentials = rng.random((lengths.sum(), 3)) + 0.01
    transition_weights = rng.random((3, 3)) + 0.01
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transition_weights)
    for word_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=word_indices.size)]
        weights = [
            potentials[word_indices, path].prod()
            * math.prod(transition_weights[step] for step in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(paths, np.divide(weights, sum(weights))):
            marginals[word_indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(potentials, transition_weights, lengths),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_detects_code_switching_and_labels_shared_words_by_context(spark, tagger):
    segments = {
        "one": "Komiru na senko",
        "two": "Schöberung na keitber ungkeit",
        "three": "нетпо na слода",
    }
    text = " — ".join(segments.values())
    [row] = collect_dicts(identify_languages(make_documents_df(spark, [text]), tagger))
    assert {
        span["lang"]: text[span["start"] : span["end"]] for span in row["lang_spans"]
    } == segments
    assert (row["lang_pred"], row["score"]) == ("two", pytest.approx(0.4, abs=0.05))
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "️",
        f"{generate_language_text('one', 1, 10_000)} {generate_language_text('two', 2, 30_000)}",
    ]
    tagged_df = identify_languages(
        with_clashing_columns(
            make_documents_df(spark, texts, [None] * len(texts)), "score"
        ),
        tagger,
    )
    actual = collect_dicts(tagged_df)
    assert tagger.languages == sorted(SYLLABLES) and "Exchange" not in get_query_plan(
        tagged_df
    )
    for text, row in zip(texts, actual, strict=True):
        assert row["lang_pred"] in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row["score"] <= 1
    assert (actual[-1]["lang_pred"], actual[-1]["score"]) == (
        "two",
        pytest.approx(0.75, abs=0.01),
    )
    assert collect_dicts(identify_languages(make_documents_df(spark, []), tagger)) == []


def test_filter_drops_only_unidentified_mixed_or_excluded_languages(spark, tagger):
    mixed_text = " ".join(
        generate_language_text(language, 3, 50) for language in SYLLABLES
    )
    texts = [
        generate_language_text("one", 1, 9),
        generate_language_text("two", 1, 9),
        mixed_text,
        "42",
        None,
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, texts), "score")
    assert collect_sorted_tuples(
        filter_by_language(documents_df, tagger)
    ) == collect_sorted_tuples(documents_df.filter("doc_id < 2"))
    assert collect_sorted_tuples(
        filter_by_language(documents_df, tagger, languages=["two"]), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(("label", "predicted"), [(None, "und"), ("only", "only")])
def test_handles_zero_or_one_training_language(spark, label, predicted):
    documents_df = make_documents_df(spark, ["word", None], langs=[label, label])
    tagger = fit_language_tagger(documents_df)
    assert collect_sorted_tuples(
        identify_languages(documents_df, tagger), "doc_id", "lang_pred"
    ) == [(0, predicted), (1, "und")]
    assert collect_sorted_tuples(
        filter_by_language(documents_df, tagger), "doc_id"
    ) == [(0,)]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    count, accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert count > 200 and accuracy >= 0.98
