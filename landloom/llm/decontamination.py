"""Benchmark contamination detection using Wu-Manber multi-pattern search."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.columns import annotate, column, sanitize_utf8
from landloom.llm.kernels.wu_manber import WORD, PassageFinder
from landloom.operators.relational import with_columns_evaluated_once
from landloom.sources import scratch

WINDOW_WORDS = 10
# Per-process memory budget for the windows searched in one pass.
MAX_TABLE_BYTES = 96 << 20

_BYTES_PER_WINDOW = 300
_PASSAGES = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, passages {_PASSAGES}, item_ids array<string>"
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Annotate each document with the passages that match the benchmark items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
    ``window_words`` words from an item, or the whole item if it is shorter. Adds or replaces these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``passages``: runs of matched words, as ``first_word``, ``n_words`` and character offsets. Positions are 0-based.
    - ``item_ids``: the ids of the items with a matching window, as sorted, distinct strings.

    The corpus is never shuffled. Windows are broadcast in chunks of about ``max_table_bytes``, so a larger benchmark
    requires multiple passes over the corpus.

    Null or empty text has no words, in documents and items alike. Texts are never truncated, and duplicate documents
    are preserved. Items with the same id count as one; items with a null id are matched but omitted from ``item_ids``.
    An empty benchmark produces no matches.
    """
    windows, metrics = scratch.materialize_measured(
        benchmark_windows(benchmark, window_words),
        size=f"sum(octet_length(concat_ws('', window, item_id)) + {_BYTES_PER_WINDOW})",
    )
    num_passes = max(1, math.ceil((metrics["size"] or 0) / max_table_bytes))
    prior_matches = F.array().cast(_PASSAGES), F.array().cast("array<string>")
    materialized = []
    for pass_idx in range(num_passes):
        finder = PassageFinder(
            windows.filter(
                f"pmod(xxhash64(window, item_id), {num_passes}) = {pass_idx}"
            ).toArrow()
        )
        documents = annotate(
            documents, _FINDINGS_SCHEMA, finder, sanitize_utf8(text), *prior_matches
        )
        if pass_idx < num_passes - 1:
            documents = scratch.materialize(documents)
            prior_matches = (F.col("passages"), F.col("item_ids"))
            scratch.release(*materialized)
            materialized = [documents]
    scratch.release(windows)
    return documents


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_passages` finds a match and return the rest unchanged."""
    packed = documents.select(
        F.struct("*").alias("document"), column(text).alias("text")
    )
    return (
        find_benchmark_passages(packed, benchmark, window_words)
        .filter("n_hit = 0")
        .select("document.*")
    )


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` (cast to string) and ``window`` (a space-separated word n-gram)."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    lowercase_text = F.translate(
        sanitize_utf8("text"), ascii_uppercase, ascii_lowercase
    )
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return (
        with_columns_evaluated_once(
            items, words=F.regexp_extract_all(lowercase_text, F.lit(WORD), 0)
        )
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"""explode(transform(sequence(1, greatest(size(words) - {window_words:d} + 1, 1)),
                first -> array_join(slice(words, first, {window_words:d}), ' '))) AS window""",
        )
        .distinct()
    )
