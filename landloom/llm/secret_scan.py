"""Secret detection: pattern matching finds candidate credentials, and a random forest filters out false positives.

To tune the model for a corpus, label the output of :func:`list_candidates` with ``is_secret`` and train on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.kernels.trees import Trees
from landloom.llm.columns import annotate, column, sanitize_utf8
from landloom.llm.kernels.findings import FeatureExtractor, Features, find_candidates
from landloom.llm.starter_findings import DICTIONARY
from landloom.operators.random_forest import fit_random_forest
from landloom.sources import scratch

MASK = "[REDACTED]"

_FINDING_FIELDS = "kind: string, start: bigint, end: bigint"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and its feature extractor."""

    describe: FeatureExtractor
    trees: Trees


def fit_secret_model(
    labelled_df: DataFrame,
    max_findings: int = 20_000,
    tree_count: int = 60,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 42,
) -> SecretModel:
    """Train a random forest of fully grown trees on findings ``(candidate, before, after, path, is_secret)``.

    Up to ``max_findings`` distinct findings are sampled by a seeded hash, which also bounds the model size. Findings
    with no candidate or no label are dropped, and training fails if none remain. Other nulls become empty strings.
    """
    extractor = FeatureExtractor(dictionary)
    input_cols = ["candidate", "before", "after", "path"]
    df = labelled_df.select(
        *(_text_or_empty(name).alias(name) for name in input_cols),
        F.expr("bigint(is_secret) AS class_id"),
    )
    df = df.filter("candidate != '' AND class_id IS NOT NULL").distinct()
    sample = df.orderBy(F.xxhash64(F.lit(seed), *df.columns)).limit(max_findings)

    def extract_features(*columns: pa.Array) -> np.ndarray:
        return np.array(
            [
                extractor(*finding)
                for finding in zip(*(col.to_pylist() for col in columns))
            ],
            float,
        ).T.copy()

    features_df = annotate(
        sample,
        ", ".join(f"{name} double" for name in Features._fields),
        extract_features,
        *map(F.col, input_cols),
    )
    features_df, metrics = scratch.materialize_measured(
        features_df.drop(*input_cols),
        harmless="count_if(class_id = 0)",
        secret="count_if(class_id = 1)",
    )
    estimator = RandomForestClassifier(
        numTrees=tree_count, maxDepth=30, featureSubsetStrategy="sqrt", seed=seed
    )
    forest = fit_random_forest(
        features_df,
        Features._fields,
        estimator,
        {0: metrics["harmless"], 1: metrics["secret"]},
    )
    scratch.release(features_df)
    return SecretModel(
        extractor,
        Trees(forest.export(df.sparkSession, "").toArrow(), Features._fields, (0, 1)),
    )


def scan_for_secrets(
    documents: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_col: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Scan each full text and add or replace ``findings``, without a shuffle. ``path`` names a file path column.

    Each finding has a ``kind``, 0-based ``start`` and ``end`` character offsets, a ``probability`` (the fraction of
    trees that classify it as a secret) and ``is_secret`` (whether that reaches ``threshold``). The matched string is
    not included. Findings are ordered by position and never overlap.

    Null or empty texts have no findings, and null paths count as empty. All rows are preserved, including duplicates.
    """
    scorer = _make_scorer(model)

    def scan(texts: pa.Array, paths: pa.Array) -> list:
        return [
            [
                [(*finding[:3], prob, prob >= threshold) for finding, prob in row]
                for row in scorer(texts, paths)
            ]
        ]

    schema = f"findings array<struct<{_FINDING_FIELDS}, probability: double, is_secret: boolean>>"
    return annotate(
        documents, schema, scan, sanitize_utf8(text_col), _text_or_empty(path)
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_col: str = "text",
    path: str | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret that :func:`scan_for_secrets` detects with ``mask``, leaving everything else unchanged."""
    scorer = _make_scorer(model)

    def redact(texts: pa.Array, paths: pa.Array) -> list:
        redacted = [None] * len(texts)
        for i, scored in enumerate(scorer(texts, paths)):
            if offsets := [
                pos
                for finding, prob in scored
                if prob >= threshold
                for pos in (finding.start, finding.end)
            ]:
                text = texts[i].as_py()
                redacted[i] = mask.join(
                    text[start:end]
                    for start, end in zip([0, *offsets[1::2]], [*offsets[::2], None])
                )
        return [redacted]

    packed = documents.select(
        F.struct("*").alias("document"),
        column(text_col).alias("text"),
        _text_or_empty(path).alias("path"),
    )
    masked = annotate(
        packed, "changed string", redact, sanitize_utf8("text"), F.col("path")
    )
    output_cols = {name: F.col("document")[name] for name in documents.columns} | {
        text_col: F.coalesce("changed", "text")
    }
    return masked.select(*(expr.alias(name) for name, expr in output_cols.items()))


def list_candidates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Return each candidate in plaintext, with its ``doc_id``, ``path``, offsets and ``before``/``after`` context."""
    df = documents.select(
        column(id_col).alias("doc_id"),
        _text_or_empty(path).alias("path"),
        sanitize_utf8(text_col).alias("text"),
    )
    schema = f"found array<struct<{_FINDING_FIELDS}, candidate: string, before: string, after: string>>"
    candidates = annotate(
        df, schema, lambda texts: [find_candidates(texts)], F.col("text")
    )
    return candidates.select("doc_id", "path", F.inline("found"))


def _make_scorer(
    model: SecretModel,
) -> Callable[[pa.Array, pa.Array], list[list[tuple]]]:
    """Build a function that returns each text's candidates, paired with the fraction of trees voting "secret"."""
    extractor, trees = model.describe, model.trees

    def score(texts: pa.Array, paths: pa.Array) -> list[list[tuple]]:
        candidates = find_candidates(texts)
        features = [
            extractor(*finding[3:], path)
            for row, path in zip(candidates, paths.to_pylist())
            for finding in row
        ]
        votes = trees.count_votes(
            np.array(features, float).reshape(-1, len(Features._fields))
        )[:, 0]
        probabilities = iter((votes[:, 1] / votes.sum(axis=1)).tolist())
        return [
            [(finding, next(probabilities)) for finding in row] for row in candidates
        ]

    return score


def _text_or_empty(col_name: str | None) -> Column:
    return (
        F.lit("")
        if col_name is None
        else F.coalesce(sanitize_utf8(col_name), F.lit(""))
    )
