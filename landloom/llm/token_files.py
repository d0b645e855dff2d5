"""Store token ids in seekable Zstandard files, so that readers decompress only the documents they need.

A dataset is a directory containing:

- ``tokens/``: files with one checksummed frame per document and a trailing seek table. Ids are little-endian unsigned
  integers of two bytes, or four for a large vocabulary. Standard ``zstd`` decompresses a file to its raw id stream.
- ``index/``: Parquet with the ``file``, ``frame`` and ``n_tokens`` of every ``doc_id``.
- ``files/``: a Parquet manifest with each ``file``, its ``id_bytes``, and ``first_token`` (the number of ids in all
  preceding files). It is written last and serves as the dataset's completion marker.

Each task attempt uses unique file names, and Spark commits the index rows of only one attempt. Orphaned files from a
lost executor are therefore never indexed or read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landloom.llm.columns import column, set_default_batch_size, sanitize_utf8
from landloom.llm.kernels.byte_bpe import TokenEncoder
from landloom.llm.kernels.seekable import FrameReader, FrameWriter
from landloom.llm.kernels.text import iter_slices
from landloom.llm.running_totals import with_exclusive_running_total
from landloom.operators.relational import repartition_evenly, summarize
from landloom.sharing import broadcast_with_code
from landloom.sources import files

MAX_FILE_BYTES = 256 << 20
MAX_FRAMES_PER_FILE = 200_000
IDS_PER_BATCH = 1_000_000

_INDEX_SCHEMA = "doc_id bigint, part bigint, file string, frame int, n_tokens bigint"
_FILES_SCHEMA = "file string, id_bytes int, first_token bigint"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_tokens_as_text: bool = False,
    compression_level: int = 3,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new dataset sorted by ascending integer ``id_col``.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` format. ``path`` must not exist yet, and must be on
    a file system accessible to both Spark and PyArrow. With ``special_tokens_as_text``, special token strings in the
    input are encoded as ordinary text rather than as their special ids.

    Null text is treated as empty and produces only the end id. Every row gets a frame, including duplicates. Null ids
    sort first, and ties on the id are broken by text hash. Empty input produces a dataset without token files.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    set_default_batch_size(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    encoder = broadcast_with_code(
        spark, TokenEncoder(tokenizer_json, special_tokens_as_text)
    )
    files.make_directory(spark, f"{path}/tokens")
    tokens_uri = _tokens_uri(spark, path)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        # Each task has one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        end_bytes = end_id.to_bytes(id_bytes, "little")
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                id_lists = encoder.value(batch["text"][row_slice])
                ids = id_lists.values.to_numpy().astype(f"<u{id_bytes}")
                offsets = id_lists.offsets.to_pylist()
                for doc_id, start, stop in zip(
                    batch["doc_id"][row_slice].to_pylist(), offsets, offsets[1:]
                ):
                    yield doc_id, ids[start:stop].tobytes() + end_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, tokens_dir = FileSystem.from_uri(tokens_uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        docs = encode_batches(batches)
        for file_index, first_doc in enumerate(docs):
            file_name = f"part-{partition_id:07d}-{file_index:07d}-{attempt_id}.zst"
            doc_ids = []
            token_counts = []
            with fs.open_output_stream(
                f"{tokens_dir}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(stream, compression_level)
                for doc_id, content in chain([first_doc], docs):
                    writer.write(content)
                    doc_ids.append(doc_id)
                    token_counts.append(len(content) // id_bytes)
                    if (
                        writer.size >= max_file_bytes
                        or writer.frames == MAX_FRAMES_PER_FILE
                    ):
                        break
                writer.finish()
            frames = np.arange(writer.frames, dtype=np.int32)
            locations = {
                "part": [partition_id] * frames.size,
                "file": [file_name] * frames.size,
                "frame": frames,
            }
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    **locations,
                    "n_tokens": token_counts,
                }
            )

    input_df = documents.select(
        column(id_col).cast("bigint").alias("doc_id"),
        sanitize_utf8(text_col).alias("text"),
    )
    # Salt with the source partition id to spread heavily duplicated rows; their relative order cannot affect the output.
    salted_df = input_df.selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS lane"
    )
    sorted_df = salted_df.repartitionByRange(
        "doc_id", "text_hash", "lane"
    ).sortWithinPartitions("doc_id", "text_hash")
    sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{path}/index")

    sizes_df = summarize(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index"),
        ["part", "file"],
        n_tokens="sum(n_tokens)",
    )
    manifest_df = with_exclusive_running_total(
        sizes_df, "n_tokens", ["part", "file"], "first_token"
    )
    manifest_df.selectExpr(
        "file", f"{id_bytes} AS id_bytes", "first_token"
    ).write.parquet(f"{path}/files")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids_df: DataFrame | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read all documents in a dataset, or only those listed in the ``doc_id`` column of ``doc_ids_df``.

    Returns ``doc_id``, ``start`` (the number of ids in all preceding documents), ``n_tokens``, ``ids_crc32`` (computed
    over the ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``. Only the requested documents'
    frames are fetched and decompressed, and a checksum mismatch fails the job. Null, unknown and duplicate ids in
    ``doc_ids_df`` add no rows.
    """
    tokens_uri = _tokens_uri(spark, path)
    fields = dict.fromkeys(
        ("doc_id", "start", "n_tokens", "ids_crc32"), ("bigint", pa.int64())
    )
    if with_ids:
        fields["ids"] = "array<int>", pa.list_(pa.int32())
    arrow_schema = pa.schema(
        (name, arrow_type) for name, (_, arrow_type) in fields.items()
    )

    def fetch_documents(request: dict) -> Iterator[dict]:
        fs, tokens_dir = FileSystem.from_uri(tokens_uri)
        with fs.open_input_file(f"{tokens_dir}/{request['file']}") as stream:
            reader = FrameReader(stream, stream.size(), request["file"])
            id_bytes = request["id_bytes"]
            for document in request["documents"]:
                ids = np.frombuffer(
                    reader.read(document["frame"]), f"<u{id_bytes}"
                ).astype("<i4")
                start = (
                    request["first_token"]
                    + reader.content_before(document["frame"]) // id_bytes
                )
                yield {
                    **document,
                    "start": start,
                    "n_tokens": ids.size,
                    "ids_crc32": crc32(ids),
                    "ids": ids,
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (row.as_py() for batch in batches for row in batch.to_struct_array())
        rows, buffered_tokens = [], 0
        for row in chain.from_iterable(map(fetch_documents, requests)):
            rows.append(row)
            buffered_tokens += row["n_tokens"]
            if buffered_tokens >= IDS_PER_BATCH or len(rows) == MAX_FRAMES_PER_FILE:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_tokens = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    if doc_ids_df is not None:
        index_df = index_df.join(doc_ids_df.select("doc_id").distinct(), "doc_id")
    requests_df = summarize(
        index_df,
        ["file"],
        documents=F.sort_array(F.collect_list(F.struct("frame", "doc_id"))),
    )
    requests_df = requests_df.join(
        spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/files"), "file"
    )
    output_schema = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in fields.items()
    )
    return repartition_evenly(requests_df).mapInArrow(read_partition, output_schema)


def _tokens_uri(spark: SparkSession, path: str) -> str:
    """Return the PyArrow-compatible URI of the token file directory."""
    return quote(files.qualify_path(spark, f"{path}/tokens"), safe=":/@").replace(
        "s3a://", "s3://", 1
    )
