"""Predefined corpus queries. Each takes a SparkSession and an input directory, and processes the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.llm.decontamination import find_benchmark_passages
from landloom.llm.html_extraction import extract_main_text
from landloom.llm.inputs import read_table, tokenizer_file
from landloom.llm.language_id import fit_language_tagger, identify_languages
from landloom.llm.license_catalog import built_in_licenses
from landloom.llm.license_scan import scan_licenses
from landloom.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from landloom.llm.secret_scan import fit_secret_model, scan_for_secrets
from landloom.llm.sentence_pieces import encode_pieces, load_piece_model
from landloom.llm.sharding import write_shuffled_shards
from landloom.llm.starter_findings import generate_synthetic_findings
from landloom.llm.token_files import read_token_files, write_token_files
from landloom.llm.vector_search import quantize_vector, top_k_by_inner_product
from landloom.sources import scratch


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_passages(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every ``query_step``-th embedding, excluding itself.

    Vectors are quantized in steps of 1/256.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 256).alias("embedding")
    )
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token id files, then read back a summary of each document."""
    path = output_dir or scratch.new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return read_token_files(spark, path, with_ids=False)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in each document, and count those the random forest classifies as secrets."""
    model = fit_secret_model(generate_synthetic_findings(spark))
    scanned = scan_for_secrets(
        read_table(spark, data_dir, "documents"), model, path="source"
    )
    secret_count = F.size(F.filter("findings", lambda finding: finding.is_secret)).cast(
        "bigint"
    )
    return scanned.select(
        "doc_id",
        secret_count.alias("n_secrets"),
        (secret_count > 0).alias("has_secret"),
        "findings",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, detected licenses and strictest license category."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), built_in_licenses(spark)
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts, and return each document's shard and position."""
    path = output_dir or scratch.new_scratch_path(spark, "shards")
    return write_shuffled_shards(
        read_table(spark, data_dir, "documents"), path, shards
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 = 2 AS held_out"
    )
    tagged = identify_languages(
        documents, fit_language_tagger(documents.filter("NOT held_out"))
    )
    return tagged.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether it round-trips losslessly."""
    model = load_piece_model(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "n_pieces", "piece_ids", "lossless")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using 4-word shingles and a Jaccard threshold of 0.8, and flag the documents to keep."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=4)
    )
