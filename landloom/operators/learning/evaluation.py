"""Confusion matrices and the metrics derived from them.

Each matrix is aggregated into a single array of rows in class order, so it is dense even when a class never occurs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.land_classes import ClassScheme
from landloom.operators.learning.samples import TEST, TRAIN
from landloom.operators.learning.scoring import Classifier
from landloom.operators.relational import summarize
from landloom.sources.tables import MODEL_RUNS


def cross_tabulate(
    rows: DataFrame,
    keys: Sequence[str],
    row_field: str,
    column_field: str,
    scheme: ClassScheme,
    **aggregates: str,
) -> DataFrame:
    """Cross-tabulate two class columns into a ``matrix`` per group. The matrix excludes rows missing either class."""
    row_exprs = (
        ", ".join(
            f"count_if({row_field} = {i} AND {column_field} = {j})" for j in scheme.ids
        )
        for i in scheme.ids
    )
    return summarize(
        rows,
        keys,
        matrix=f"array({', '.join(f'array({expr})' for expr in row_exprs)})",
        **aggregates,
    )


def marginal_sums_sql(scheme: ClassScheme) -> tuple[list[str], list[str]]:
    """Return SQL expressions for the row totals and column totals of ``matrix``."""
    indices = range(len(scheme.ids))
    cells = [[f"matrix[{i}][{j}]" for j in indices] for i in indices]
    return [f"({' + '.join(row)})" for row in cells], [
        f"({' + '.join(column)})" for column in zip(*cells)
    ]


def explode_matrix(
    matrices: DataFrame, row_field: str, column_field: str, scheme: ClassScheme
) -> DataFrame:
    """Explode each matrix into one row per class pair, with its count ``n`` and the matrix ``total``."""
    entries = ", ".join(
        f"struct({row_id}L AS {row_field}, {column_id}L AS {column_field}, matrix[{i}][{j}] AS n)"
        for i, row_id in enumerate(scheme.ids)
        for j, column_id in enumerate(scheme.ids)
    )
    row_totals, _ = marginal_sums_sql(scheme)
    return matrices.selectExpr(
        f"inline(array({entries}))", f"{' + '.join(row_totals)} AS total"
    )


def with_accuracy_metrics(matrices: DataFrame, scheme: ClassScheme) -> DataFrame:
    """Add ``scored_count``, ``correct_count``, ``overall_accuracy`` and Cohen's ``kappa``, null where undefined."""
    row_totals, column_totals = marginal_sums_sql(scheme)
    marginal_product_sum = " + ".join(
        f"double({row}) * {column}" for row, column in zip(row_totals, column_totals)
    )
    return (
        matrices.selectExpr(
            "*",
            f"{' + '.join(row_totals)} AS scored_count",
            f"{' + '.join(f'matrix[{i}][{i}]' for i in range(len(scheme.ids)))} AS correct_count",
        )
        .selectExpr(
            "*",
            "try_divide(correct_count, scored_count) AS overall_accuracy",
            f"try_divide({marginal_product_sum}, double(scored_count) * scored_count) AS chance",
        )
        .selectExpr(
            "* EXCEPT (chance)",
            "try_divide(overall_accuracy - chance, 1 - chance) AS kappa",
        )
    )


def compute_accuracy_metrics(
    classified: DataFrame, keys: Sequence[str], scheme: ClassScheme, **aggregates: str
) -> DataFrame:
    """Evaluate ``classification`` against ``class_id`` per group, using :func:`with_accuracy_metrics`."""
    return with_accuracy_metrics(
        cross_tabulate(
            classified, keys, "class_id", "classification", scheme, **aggregates
        ),
        scheme,
    )


def build_confusion_matrix(classified: DataFrame, scheme: ClassScheme) -> DataFrame:
    """Return the count and class names for every pair of actual and predicted classes."""
    matrix = cross_tabulate(classified, [], "class_id", "classification", scheme)
    name_columns = {
        "actual_name": scheme.name("actual_id"),
        "predicted_name": scheme.name("predicted_id"),
    }
    entries = explode_matrix(matrix, "actual_id", "predicted_id", scheme)
    return entries.withColumns(name_columns).select(
        "actual_id", "predicted_id", *name_columns, "n"
    )


def score_versions(
    test_samples: DataFrame, nodes: DataFrame, scheme: ClassScheme
) -> DataFrame:
    """Compute accuracy and kappa for every stored model version in one pass over the samples, and rank by accuracy."""
    metrics = compute_accuracy_metrics(
        Classifier(nodes, scheme).classify(test_samples), ["model_version"], scheme
    )
    versions = summarize(
        nodes, ["model_version"], tree_count="count(DISTINCT tree_index)"
    )
    return versions.join(metrics, "model_version", "left").selectExpr(
        "model_version",
        "tree_count",
        "nvl(scored_count, 0) AS test_count",
        "nvl(correct_count, 0) AS correct_count",
        "overall_accuracy",
        "kappa",
        "row_number() OVER (ORDER BY overall_accuracy DESC NULLS LAST, model_version) AS accuracy_rank",
    )


def build_run_record(
    samples: DataFrame,
    classifier: Classifier,
    version: str,
    trained_at: datetime,
    importance: Mapping[str, float] | None = None,
) -> DataFrame:
    """Evaluate a classifier on the test split and build its run log record. A naive ``trained_at`` is treated as UTC."""
    if version is None or trained_at is None:
        raise ValueError("A run needs a model version and a time")
    classified = classifier.classify(samples.filter(TEST)).unionByName(
        samples.filter(TRAIN), allowMissingColumns=True
    )
    scheme = classifier.scheme
    metrics = compute_accuracy_metrics(
        classified,
        [],
        scheme,
        train_count=f"count_if({TRAIN})",
        test_count=f"count_if({TEST})",
    )
    json_prefix = f'{{"class_order": {json.dumps([land_class.name for land_class in scheme.classes])}, "matrix": '
    run_columns = {
        "model_version": F.lit(version),
        "trained_at": F.lit(
            trained_at if trained_at.tzinfo else trained_at.replace(tzinfo=timezone.utc)
        ),
        "confusion_matrix_json": F.concat(
            F.lit(json_prefix),
            F.expr("replace(to_json(matrix), ',', ', ')"),
            F.lit("}"),
        ),
        "variable_importance_json": F.lit(
            json.dumps(importance) if importance else None
        ).cast("string"),
    }
    return metrics.withColumns(run_columns).select(*MODEL_RUNS.columns)
