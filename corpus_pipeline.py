"""Training corpus pipeline: language filtering, deduplication, decontamination, secret redaction and tokenization.

Every stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns. Any column may contain nulls, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.llm.decontamination import drop_contaminated
from landloom.llm.inputs import read_table, tokenizer_file
from landloom.llm.language_id import fit_language_tagger, filter_by_language
from landloom.llm.near_duplicates import drop_near_duplicates
from landloom.llm.secret_scan import MASK, fit_secret_model, redact_secrets
from landloom.llm.sentence_pieces import encode_pieces, load_piece_model
from landloom.llm.starter_findings import generate_synthetic_findings
from landloom.sources import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single language in the ``lang`` column.

    The filter ignores a document's own ``lang``, which may be null. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_tagger(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, 0.8 similarity threshold), keeping the lowest-id row per cluster.

    Rows with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for masked texts. No rows are dropped."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(generate_synthetic_findings(spark)), path="source"
    )
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids. Null or empty text yields no tokens."""
    encoded_df = encode_pieces(
        docs, load_piece_model(tokenizer_file("piece_bpe_32k.model"))
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_pieces", "piece_ids", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = scratch.materialize(stage(spark, docs, sf_dir)), docs
        scratch.release(previous_docs)
    return docs
