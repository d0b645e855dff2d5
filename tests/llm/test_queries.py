import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from landloom.llm import definitions, queries
from landloom.llm.__main__ import main
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION),
        (queries.nearest_embeddings, definitions.NEAREST_EMBEDDINGS),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_shards_preserve_all_document_text(spark, tiny_dir):
    documents = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in documents
    ]
    assert collect_sorted_tuples(
        queries.shuffled_shards(spark, tiny_dir), "doc_id", "size", "text_crc32"
    ) == sorted(expected)


def test_cli_retains_token_files_and_writes_listing(spark, tiny_dir, tmp_path):
    listing_path = str(tmp_path / "listing")
    job_dir = str(tmp_path / "dataset")
    main(
        [
            "token_file_contents",
            "--input",
            tiny_dir,
            "--output",
            listing_path,
            "--job-dir",
            job_dir,
        ]
    )
    assert (
        spark.read.parquet(listing_path).count()
        == pq.read_metadata(f"{tiny_dir}/documents.parquet").num_rows
    )
    assert list(tmp_path.glob("dataset/tokens/*.zst"))


def test_detects_all_license_notices_in_sample_corpus(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected_ids = [
        (row["doc_id"],)
        for row in documents
        if "icense" in row["text"] or "rights reserved" in row["text"]
    ]
    assert collect_sorted_tuples(
        queries.document_licenses(spark, sample_dir).filter("size(licenses) > 0"),
        "doc_id",
    ) == sorted(expected_ids)
