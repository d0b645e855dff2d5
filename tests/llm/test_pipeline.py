import pytest

import corpus_pipeline
from landloom.llm.inputs import tokenizer_file
from landloom.llm.secret_scan import MASK
from landloom.llm.sentence_pieces import decode_pieces, load_piece_model
from landloom.sources.namespace import create_literal_df
from landloom.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, prose, with_clashing_columns
from tests.support import collect_dicts, collect_sorted_tuples

BENCHMARK_ITEM = prose("item", 30)
# Fake credential, used only for testing.
SECRET = "9f2c71d04be85a36c1d7e09b52fa48c3d6710e2b"


@pytest.fixture
def folder(spark, tmp_path):
    create_literal_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    texts = {doc_id: prose(doc_id, 150) for doc_id in range(20)} | {
        20: prose(20, 30_000)
    }
    texts |= {
        30: None,
        31: "",
        32: "12 34",
        40: texts[1],
        41: texts[2] + " more",
        50: f"{prose(50, 80)} {BENCHMARK_ITEM}",
    }
    texts |= {60: f'{prose(60, 80)} token = "{SECRET}"', None: prose("no id", 50)}
    ids = [*texts, 3]
    docs_df = make_documents_df(
        spark,
        [texts[doc_id] for doc_id in ids],
        ids,
        langs=["xx"] * 10 + [None] * (len(ids) - 10),
    )
    docs_df = with_clashing_columns(
        docs_df, "score", "kept", "n_hit", "changed", "piece_ids"
    )

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[30, 31, 32], [3, 40, 41], [50], [], []], strict=True
    ):
        stage_input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            ids.remove(doc_id)
        assert sorted(map(str, ids)) == sorted(
            str(doc_id) for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ), name
        assert name == "sentencepiece" or docs_df.dtypes == stage_input_df.dtypes

    texts[60] = texts[60].replace(SECRET, MASK)
    assert stage_input_df.filter("n_chars != length(text)").isEmpty()
    decoded = collect_dicts(
        decode_pieces(docs_df, load_piece_model(tokenizer_file("piece_bpe_32k.model")))
    )
    assert {row["doc_id"]: row["text"] for row in decoded} == {
        doc_id: texts[doc_id] for doc_id in ids
    }


def test_empty_corpus_produces_no_tokens(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, folder), "doc_id", "piece_ids")
        == []
    )
