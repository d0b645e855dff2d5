"""Annual time series per cell. A cell has at most one observation per scene, which bounds every group's size."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame

from landloom.functions.literals import double
from landloom.operators.medians import compute_small_group_medians
from landloom.operators.raster.composites import pack_cell_key, unpack_cell_key
from landloom.operators.raster.scenes import with_features
from landloom.operators.relational import summarize

DAYS_PER_CYCLE = 365
MIN_MONTHS_FOR_FIT = 4
# Amplitudes and residuals below this are floating-point noise.
NDVI_TOLERANCE = 1e-9


def compute_monthly_ndvi(observations: DataFrame) -> DataFrame:
    """Compute median NDVI per cell for all twelve months.

    Interior gaps are interpolated linearly. Leading and trailing gaps take the nearest observed value.
    """
    monthly = _ndvi_by_cell(observations).selectExpr(
        "cell", "month(acquired) AS month", "ndvi"
    )
    cell_series = summarize(
        compute_small_group_medians(
            monthly, ["cell", "month"], ["ndvi"], observation_count="count(*)"
        ),
        ["cell"],
        observed="sort_array(collect_list(struct(month, observation_count, ndvi)))",
        month_bits="bit_or(shiftleft(1, month))",
    )
    prior_month_count = "bit_count(month_bits & (shiftleft(1, month) - 1))"
    with_neighbors = cell_series.selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    ).selectExpr(
        "cell",
        "month",
        f"get(observed, {prior_month_count} - 1) AS last",
        f"get(observed, {prior_month_count}) AS next",
    )
    interpolated = with_neighbors.selectExpr(
        "cell",
        "month",
        "IF(next.month = month, next.observation_count, 0) AS observation_count",
        """CASE WHEN next.month = month OR last IS NULL THEN next.ndvi
                WHEN next IS NULL THEN last.ndvi
                ELSE last.ndvi + (next.ndvi - last.ndvi) * (month - last.month) / (next.month - last.month)
           END AS ndvi""",
    )
    return unpack_cell_key(interpolated)


def fit_seasonal_cycle(observations: DataFrame, origin: date) -> DataFrame:
    """Fit an annual NDVI harmonic by least squares for each cell observed in enough months.

    ``peak_day`` is measured from ``origin``.
    """
    radians_per_day = double(2 * math.pi / DAYS_PER_CYCLE)
    angle = f"datediff(acquired, DATE '{origin}') * {radians_per_day}"
    harmonics = (
        _ndvi_by_cell(observations)
        .repartition("cell")
        .selectExpr("*", f"cos({angle}) AS c", f"sin({angle}) AS s")
    )
    moments = summarize(
        harmonics,
        ["cell"],
        months="bit_count(bit_or(shiftleft(1, month(acquired))))",
        **{f"mean_{x}": f"avg({x})" for x in ("c", "s", "ndvi")},
        **{
            f"{x}_{y}": f"covar_pop({x}, {y})"
            for x, y in ("cc", "cs", "ss", ("c", "ndvi"), ("s", "ndvi"))
        },
        points="collect_list(struct(c, s, ndvi))",
    ).filter(f"months >= {MIN_MONTHS_FOR_FIT}")

    # Sum the residuals directly: deriving them from the moments causes catastrophic cancellation on a close fit.
    squared_error = "aggregate(points, 0D, (total, p) -> total + pow(p.ndvi - level - a * p.c - b * p.s, 2))"
    fitted = (
        moments.selectExpr(
            "*",
            "try_divide(c_ndvi * s_s - s_ndvi * c_s, c_c * s_s - c_s * c_s) AS a",
            "try_divide(s_ndvi * c_c - c_ndvi * c_s, c_c * s_s - c_s * c_s) AS b",
        )
        .selectExpr(
            "*",
            "mean_ndvi - a * mean_c - b * mean_s AS level",
            "hypot(a, b) AS amplitude",
        )
        .selectExpr("*", f"sqrt({squared_error} / size(points)) AS rmse")
    )
    tolerance = double(NDVI_TOLERANCE)
    fit_summary = fitted.selectExpr(
        "cell",
        "bigint(size(points)) AS observation_count",
        "level",
        f"IF(amplitude < {tolerance}, 0, amplitude) AS amplitude",
        f"IF(amplitude < {tolerance}, NULL, pmod(atan2(b, a) / {radians_per_day}, {DAYS_PER_CYCLE})) AS peak_day",
        f"IF(rmse < {tolerance}, 0, rmse) AS rmse",
    )
    return unpack_cell_key(fit_summary)


def compute_wet_day_frequency(observations: DataFrame) -> DataFrame:
    """Compute each cell's fraction of observed days with positive NDWI, and the first and last such dates."""
    days = pack_cell_key(
        observations.filter("b3 >= 0 AND b8 >= 0 AND (b3 > 0 OR b8 > 0)")
    ).selectExpr("cell", "acquired", "IF(b3 > b8, acquired, NULL) AS wet_on")
    cells = summarize(
        days.repartition("cell"),
        ["cell"],
        observed_days="bigint(size(collect_set(acquired)))",
        wet_days="bigint(size(collect_set(wet_on)))",
        frequency="size(collect_set(wet_on)) / size(collect_set(acquired))",
        first_wet="min(wet_on)",
        last_wet="max(wet_on)",
    )
    return unpack_cell_key(cells)


def _ndvi_by_cell(observations: DataFrame) -> DataFrame:
    return (
        pack_cell_key(with_features(observations))
        .filter("ndvi IS NOT NULL")
        .select("cell", "acquired", "ndvi")
    )
