"""Evaluate a classified map against field points, another model, or another time period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from landloom.functions.grid import cell_hectares
from landloom.functions.land_classes import ClassScheme
from landloom.operators.learning.evaluation import (
    cross_tabulate,
    marginal_sums_sql,
    explode_matrix,
)
from landloom.operators.learning.scoring import Classifier, classify_image
from landloom.operators.raster.composites import build_median_composite
from landloom.operators.raster.sampling import CELL_KEYS, with_grid_cell
from landloom.operators.raster.scenes import with_features
from landloom.operators.relational import summarize
from landloom.settings import Grid


def compute_accuracy_per_class(
    points: DataFrame, land_use: DataFrame, grid: Grid, scheme: ClassScheme
) -> DataFrame:
    """Compute producer's accuracy, user's accuracy and F1 per class from the field points in mapped cells."""
    matched_points = with_grid_cell(points, grid).join(
        land_use.selectExpr(*CELL_KEYS, "class_id AS mapped_id"), CELL_KEYS
    )
    class_structs = ", ".join(
        f"struct({class_id}L AS class_id, {row_total} AS surveyed_count,"
        f" {column_total} AS mapped_count, matrix[{i}][{i}] AS correct_count)"
        for i, (class_id, row_total, column_total) in enumerate(
            zip(scheme.ids, *marginal_sums_sql(scheme))
        )
    )
    return (
        cross_tabulate(matched_points, [], "class_id", "mapped_id", scheme)
        .selectExpr(f"inline(array({class_structs}))")
        .selectExpr(
            "*",
            "try_divide(correct_count, surveyed_count) AS producer_accuracy",
            "try_divide(correct_count, mapped_count) AS user_accuracy",
            "try_divide(2 * correct_count, surveyed_count + mapped_count) AS f1",
        )
    )


def estimate_areas(
    points: DataFrame, land_use: DataFrame, grid: Grid, scheme: ClassScheme
) -> DataFrame:
    """Estimate each class's true area and its standard error with the stratified estimator of Olofsson et al. (2014).

    The mapped classes are the strata. Estimates are null unless every stratum contains at least two field points.
    """
    class_ids = dict(enumerate(scheme.ids))
    label_counts = {
        f"labelled_{i}": f"count_if(class_id = {class_ids[i]})" for i in class_ids
    }
    per_cell = summarize(
        with_grid_cell(points.filter(scheme.holds("class_id")), grid),
        CELL_KEYS,
        checked="count(*)",
        **label_counts,
    )
    strata = summarize(
        land_use.join(per_cell, CELL_KEYS, "left").withColumn(
            "hectares", cell_hectares("py", grid)
        ),
        ["class_id"],
        hectares="sum(hectares)",
        checked="nvl(sum(checked), 0)",
        **{f"share_{i}": f"sum(labelled_{i}) / sum(checked)" for i in class_ids},
    )
    class_structs = ", ".join(
        f"struct({class_ids[i]}L AS class_id, sum(IF(class_id = {class_ids[i]}, hectares, 0)) AS mapped,"
        f" sum(hectares * share_{i}) AS estimated,"
        f" sum(try_divide(hectares * hectares * share_{i} * (1 - share_{i}), checked - 1)) AS variance)"
        for i in class_ids
    )
    return (
        summarize(
            strata,
            [],
            classes=f"array({class_structs})",
            estimable="count_if(checked < 2) = 0",
        )
        .selectExpr("inline(classes)", "estimable")
        .selectExpr(
            "class_id",
            "nvl(mapped, 0) AS mapped_hectares",
            "IF(estimable, nvl(estimated, 0), NULL) AS estimated_hectares",
            "IF(estimable, sqrt(nvl(variance, 0)), NULL) AS standard_error",
        )
    )


def compare_models(
    image: DataFrame, old_model: Classifier, new_model: Classifier
) -> DataFrame:
    """Compute the count and share of cells for every pair of classes predicted by the old and new models."""
    classified = classify_image(
        classify_image(image, old_model).withColumnRenamed("class_id", "old_id"),
        new_model,
    )
    class_columns = ["old_class_id", "new_class_id"]
    return explode_matrix(
        cross_tabulate(classified, [], "old_id", "class_id", old_model.scheme),
        *class_columns,
        old_model.scheme,
    ).selectExpr(*class_columns, "n AS cell_count", "try_divide(n, total) AS share")


def compare_periods(
    observations: DataFrame, classifier: Classifier, cutoff_date: date
) -> DataFrame:
    """Return the cells whose class differs between the composites before ``cutoff_date`` and from that date onwards.

    Both composites are built in a single shuffle. A cell that is unclassified in either period is treated as unchanged.
    """
    periods = observations.selectExpr("*", f"acquired >= DATE '{cutoff_date}' AS after")
    classified = classify_image(
        with_features(build_median_composite(periods, ["after"])), classifier
    )
    return summarize(
        classified,
        CELL_KEYS,
        from_class_id="max(class_id) FILTER (WHERE NOT after)",
        to_class_id="max(class_id) FILTER (WHERE after)",
        ndvi_before="max(ndvi) FILTER (WHERE NOT after)",
        ndvi_after="max(ndvi) FILTER (WHERE after)",
    ).filter("from_class_id != to_class_id")
