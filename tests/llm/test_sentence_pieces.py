from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from landloom.llm.inputs import tokenizer_file
from landloom.llm.kernels.text import ChunkTokenCache
from landloom.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_dicts, collect_sorted_tuples

FRAGMENTS = [
    " ",
    " ",
    "     ",
    "\n",
    "\r",
    "the",
    "in",
    "e",
    "s",
    "tion",
    "==",
    "-",
    ".",
    "é",
    "ñ",
    "日",
    "𝔘",
    "͸",
    "1",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=5,
)


def load_reference_and_model(model_file):
    return SentencePieceProcessor(model_file=str(model_file)), load_piece_model(
        model_file
    )


@pytest.fixture(scope="module")
def bpe():
    return load_reference_and_model(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Build a unigram model from the BPE vocabulary with random scores, no byte fallback and extra whitespace removed."""
    proto = ModelProto.FromString(
        Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    )
    rng = Random(0)
    del proto.pieces[3:259]
    for piece in proto.pieces[3:]:
        piece.score = -rng.uniform(3, 12)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return load_reference_and_model(path)


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None)
def test_bpe_encoding_matches_reference_and_round_trips(bpe, texts):
    reference, model = bpe
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]


@given(texts=TEXTS)
@settings(max_examples=200, deadline=None)
def test_unigram_encoding_matches_reference_ignoring_order(unigram, texts):
    reference, model = unigram
    # Compare sorted IDs: for a repeated character, different orderings of the same pieces have equal scores.
    assert [*map(sorted, model.encode(pa.array(texts)).to_pylist())] == [
        *map(sorted, reference.encode(texts))
    ]


def test_encoding_matches_reference_when_cache_overflows(bpe, tiny_dir, monkeypatch):
    monkeypatch.setattr(ChunkTokenCache, "MAX_BYTES", 300_000)
    reference, model = bpe
    for batch in pq.read_table(f"{tiny_dir}/documents.parquet").to_batches(40):
        assert model.encode(batch["text"]).to_pylist() == reference.encode(
            batch["text"].to_pylist(), num_threads=1
        )


def test_edge_case_and_long_texts_round_trip(spark):
    reference, model = load_reference_and_model(tokenizer_file("piece_bpe_32k.model"))
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        prose(1, 40_000),
        "a" * 50_000,
        "a literal ▁sign",
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(make_documents_df(spark, texts), "piece_ids", "lossless"),
        model,
    )
    assert "Exchange" not in get_query_plan(encoded_df)
    decoded_rows = collect_dicts(decode_pieces(encoded_df, model))
    assert [row["text"] for row in decoded_rows] == [text or "" for text in texts]
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"])
        for row in decoded_rows
    )
    assert [row["piece_ids"] for row in decoded_rows[:-1]] == [
        reference.encode(text or "") for text in texts[:-1]
    ]
    assert collect_dicts(encode_pieces(make_documents_df(spark, []), model)) == []


def test_decode_handles_null_control_and_invalid_ids(spark):
    reference, model = load_reference_and_model(tokenizer_file("piece_bpe_32k.model"))
    id_lists = [
        None,
        [],
        [1, *reference.encode("hi"), 2],
        [None, 10**6],
        [reference.piece_to_id("<0xC3>")],
    ]
    decoded_df = decode_pieces(
        create_literal_df(
            spark, list(enumerate(id_lists)), "n int, piece_ids array<int>"
        ),
        model,
    )
    assert [text for _, text in collect_sorted_tuples(decoded_df, "n", "text")] == [
        "",
        "",
        "hi",
        "⁇  ⁇ ",
        "�",
    ]
