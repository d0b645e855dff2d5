"""Recognizing licences by the digest of their canonical text, with built-in functions only.

The canonical form follows the SPDX matching guidelines: case, punctuation, white space and line breaks mean nothing,
copyright lines are left out, and equivalent spellings become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.llm.columns import column, sanitize_utf8
from landloom.llm.license_catalog import CATEGORIES
from landloom.operators.relational import (
    apply_join_hint,
    summarize,
    with_columns_evaluated_once,
)
from landloom.sources.scratch import materialize_measured

# Spellings that count as the same, each with its canonical one.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencor": "licensor",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_END = r"\r\n?|\n"
# The word alone makes no copyright line, as a licence's own sentences can start a line with it.
_YEAR = r"\d{4}|[<\[{]"
_COPYRIGHT_LINE = rf"^[^\p{{L}}\p{{N}}]*(?:portions\s+)?(?:copyright[\s:]*(?:\(c\)|©|{_YEAR})|©|\(c\)\s*(?:{_YEAR}))"
_RESERVED_LINE = "allrightsreserved"
# How a line of a source comment starts. Lines that name an interpreter or an encoding are no part of one.
_COMMENT_LINE = r"^\s*(?:#(?!!|\s*-\*-)|//|/?\*|--|;|%)"


def scan_licenses(
    documents: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Look every document up in a table of ``known`` texts ``(license_id, category, text)``.

    A known row may give its ``digest`` in place of its text. The entire text of a document is looked up, and so is each
    entire paragraph, line and run of source comment lines, which is where notices and file headers stand. No text is
    shuffled. Returns one row per document:

    - ``doc_id``, and ``digest``: the SHA-256 of its canonical text, which also groups copies of unknown licences.
    - ``licenses``: the sorted ids found in it, and ``category``: the strictest of theirs, or null.
    - ``is_license_text``: whether the document as a whole is a known text.

    A null or empty text has the digest of the empty string, and matches nothing. Rows with the same id, null or not,
    and the same text give one row. Known rows without an id or a word are ignored, and a text that is known under
    several ids gives them all. Other columns are ignored.
    """
    digests, found = materialize_measured(_known_digests(known), size="count(*)")
    texts = documents.select(
        column(key).alias("doc_id"),
        F.coalesce(sanitize_utf8(text), F.lit("")).alias("text"),
    )
    lined = with_columns_evaluated_once(
        texts, lines=_canonical_lines(F.col("text")), text_hash=F.xxhash64("text")
    )
    paragraphs = F.split(
        F.array_join(F.array_remove("lines", _RESERVED_LINE), "\n"), r"\n\n+"
    )
    parts = F.array_union(
        F.transform(paragraphs, lambda it: F.array_join(F.split(it, "\n"), "")), "lines"
    )
    parts = F.array_union(parts, _comment_blocks(F.col("text"), "lines"))
    units = lined.select(
        "doc_id", "text_hash", F.posexplode(F.array_prepend(parts, _whole("lines")))
    )
    matches = (
        units.selectExpr(
            "doc_id", "text_hash", "pos = 0 AS is_whole", "sha2(col, 256) AS digest"
        )
        .join(apply_join_hint(digests, found["size"]), "digest", "left")
        .filter("is_whole OR license_id IS NOT NULL")
    )
    strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    return summarize(
        matches,
        ["doc_id", "text_hash"],
        digest="max(IF(is_whole, digest, NULL))",
        licenses="sort_array(collect_set(license_id))",
        category=F.max(F.struct(strictness, "category"))["category"],
        is_license_text="bool_or(is_whole AND license_id IS NOT NULL)",
    ).drop("text_hash")


def _known_digests(known: DataFrame) -> DataFrame:
    given = F.col("digest") if "digest" in known.columns else F.lit(None)
    entries = known.select(
        "license_id", "category", "text", given.alias("given")
    ).filter("license_id IS NOT NULL")
    lined = with_columns_evaluated_once(
        entries, lines=_canonical_lines(sanitize_utf8("text"))
    )
    # A known text can be the reservation of rights itself.
    canonical = F.coalesce(
        *(
            F.nullif(text, F.lit(""))
            for text in (_whole("lines"), F.array_join("lines", ""))
        )
    )
    digests = lined.select(
        F.coalesce("given", F.sha2(canonical, 256)).alias("digest"),
        "license_id",
        "category",
    )
    return digests.filter("digest IS NOT NULL").distinct()


def _whole(lines: str) -> Column:
    """The canonical text. A line that only reserves all rights belongs to the copyright lines."""
    return F.array_join(F.array_remove(lines, _RESERVED_LINE), "")


def _comment_blocks(text: Column, lines: str) -> Column:
    """The canonical text of each run of comment lines, which can hold several paragraphs."""

    def part(line: Column, canonical: Column) -> Column:
        wording = F.when(canonical != _RESERVED_LINE, canonical).otherwise("")
        closing = F.when(line.contains("*/"), "\n").otherwise("")
        return F.when(line.rlike(_COMMENT_LINE), F.concat(wording, closing)).otherwise(
            "\n"
        )

    return F.split(
        F.array_join(F.zip_with(F.split(text, _LINE_END), lines, part), ""), r"\n+"
    )


def _canonical_lines(text: Column) -> Column:
    """Each line's letters and digits alone. Of a copyright line, only a reservation of rights is left."""
    spellings = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )

    def respelled(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_SPELLINGS), spellings[word]).otherwise(word)

    def canonical(line: Column) -> Column:
        words = F.transform(
            F.regexp_extract_all(line, F.lit(r"[\p{L}\p{N}]+|&"), 0), respelled
        )
        reservation = F.when(
            line.contains("all rights reserved"), _RESERVED_LINE
        ).otherwise("")
        return F.when(line.rlike(_COPYRIGHT_LINE), reservation).otherwise(
            F.array_join(words, "")
        )

    return F.transform(F.split(F.lower(text), _LINE_END), canonical)
