import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from landloom.llm.inputs import tokenizer_file
from landloom.llm.kernels.byte_bpe import TokenEncoder
from landloom.llm.kernels.seekable import FrameReader, FrameWriter
from landloom.llm.token_files import read_token_files, write_token_files
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

END_ID = 2
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "a",
    "Word",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "<",
    "<|endoftext|>",
    "日",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    reference = Tokenizer.from_file(tokenizer_file(request.param))
    return reference, TokenEncoder(reference.to_str(), special_tokens_as_text=False)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    reference, encoder = tokenizers
    assert encoder(pa.array(texts)).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_token_files_store_all_documents_in_order_and_support_random_access(
    spark, tmp_path
):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        *(prose(n, 40) for n in range(30)),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 99, 99]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts[::-1], doc_ids[::-1]), "file", "frame", "lane"
    ).repartition(3)
    write_token_files(
        docs_df, str(output_dir), tokenizer_path, END_ID, max_file_bytes=1500
    )

    reference = Tokenizer.from_file(tokenizer_path)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_tuples(
        read_token_files(spark, str(output_dir)),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
        "ids",
    ) == [
        (offset, doc_id, len(tokens), zlib.crc32(np.array(tokens, "<u4")), tokens)
        for offset, doc_id, tokens in zip(offsets, doc_ids, expected)
    ]

    files = sorted(output_dir.glob("tokens/*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    reader = zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    )
    assert len(files) > 2 and np.frombuffer(reader.readall(), "<u2").tolist() == sum(
        expected, []
    )

    # Deliberately corrupt the first frame, and add an orphan file to simulate partial output from a lost executor.
    corrupted = bytearray(files[0].read_bytes())
    corrupted[9] ^= 1
    files[0].write_bytes(corrupted)
    (output_dir / "tokens" / "part-0000000-0000000-lost.zst").write_bytes(b"cut short")
    requested_ids_df = create_literal_df(
        spark, [(doc_ids[3],), (doc_ids[3],), (None,), (12345,)], "doc_id bigint"
    )
    assert collect_sorted_tuples(
        read_token_files(spark, str(output_dir), requested_ids_df), "doc_id", "ids"
    ) == [(doc_ids[3], expected[3])]
    with pytest.raises(PythonException, match="Frame 0 of .* is damaged"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer_path, END_ID)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_token_ids_exceeding_uint16(spark, tmp_path, texts):
    write_token_files(
        make_documents_df(spark, texts),
        str(tmp_path / "out"),
        tokenizer_file("byte_bpe_50k.json"),
        70_000,
    )
    assert [
        row["ids"]
        for row in collect_dicts(read_token_files(spark, str(tmp_path / "out")))
    ] == [[70_000]] * len(texts)


@pytest.mark.parametrize("kept", [slice(-1), slice(1, None), slice(-9, None), slice(0)])
def test_frame_reader_rejects_truncated_file(kept):
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    writer.write(b"some content")
    writer.finish()
    content = stream.getvalue()[kept]
    with pytest.raises(OSError, match="seek table"):
        FrameReader(io.BytesIO(content), len(content), "file")
