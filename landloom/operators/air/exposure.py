"""Spatial analysis of current PM2.5. ``sites`` is the output of :func:`landloom.operators.air.latest.pm25_sites`."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme
from landloom.functions.literals import double
from landloom.functions.pm25 import MODERATE
from landloom.functions.sphere import EARTH_RADIUS_KM, distance_km, make_position
from landloom.operators.proximity import (
    cluster_by_distance,
    join_nearest_site,
    sum_within_radius,
)
from landloom.operators.relational import join_lookup, summarize
from landloom.sources.scratch import materialize, materialize_all

# Site-to-node distances are clamped to this minimum when computing inverse distance weights.
MIN_WEIGHT_KM = 0.01


def find_nearest_pm25(
    polygons: DataFrame, sites: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Return the nearest site within ``radius_km`` of each polygon's ``lon`` and ``lat``, with its PM2.5 value."""
    points_df = polygons.select(
        "feature_id", "class_id", make_position("lon", "lat").alias("place")
    )
    sites, points_df = materialize_all(sites, points_df)
    nearest_df = join_nearest_site(
        points_df, "place", sites, "site", radius_km, tiebreak="location"
    )
    return nearest_df.select(
        "feature_id", "class_id", "location", "distance_km", "pm25"
    )


def summarize_nearby_land_use(
    sites: DataFrame,
    polygons: DataFrame,
    radius_km: float = 1.0,
    scheme: ClassScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the count and total unclipped area of polygons with a centroid within ``radius_km``, per site and class."""
    metrics = {"feature_count": "count(*)", "area_m2": "sum(area_m2)"}
    points_df = summarize(polygons, ["lon", "lat", "class_id"], **metrics).withColumn(
        "place", make_position("lon", "lat")
    )
    sites, points_df = materialize_all(sites, points_df.drop("lon", "lat"))
    totals_df = sum_within_radius(
        points_df, "place", sites, "site", radius_km, ["class_id"], list(metrics)
    )
    joined_df = join_lookup(
        sites.withColumn("class_id", F.explode(scheme.all_ids())),
        totals_df,
        ["site", "class_id"],
        "left",
    )
    return joined_df.selectExpr(
        "location",
        "class_id",
        "pm25",
        *(f"nvl({metric}, 0) AS {metric}" for metric in metrics),
    )


def interpolate_pm25_surface(
    sites: DataFrame, step_degrees: float = 0.05, radius_km: float = 25.0
) -> DataFrame:
    """Interpolate PM2.5 onto a regular grid, weighting the sites within ``radius_km`` by inverse squared distance.

    Each site position is exploded into the grid nodes within its radius, which avoids both a full grid and a join.
    """
    num_columns = round(360 / step_degrees)
    if num_columns % 4 or not math.isclose(num_columns * step_degrees, 360):
        raise ValueError("step_degrees must divide 90 degrees")
    step = double(step_degrees)
    radius_rad = radius_km / EARTH_RADIUS_KM
    lat_delta = double(math.degrees(radius_rad))
    lon_delta = f"IF(abs(site.lat) + {lat_delta} < 90, degrees(asin({double(math.sin(radius_rad))} / cos_lat)), 180)"
    first_row = (
        f"greatest(floor((site.lat - {lat_delta}) / {step}), {-num_columns // 4})"
    )
    last_row = (
        f"least(floor((site.lat + {lat_delta}) / {step}), {num_columns // 4 - 1})"
    )
    first_column = f"floor((site.lon - {lon_delta}) / {step})"
    last_column = f"least(floor((site.lon + {lon_delta}) / {step}), {first_column} + {num_columns - 1})"

    positions_df = summarize(
        sites,
        ["site"],
        copies="count(*)",
        total="sum(pm25)",
        low="min(pm25)",
        high="max(pm25)",
    )
    weighted_df = (
        positions_df.selectExpr(
            "*",
            "cos(radians(site.lat)) AS cos_lat",
            f"explode(sequence(int({first_row}), int({last_row}))) AS gy",
        )
        .selectExpr(
            "*", f"explode(sequence({first_column}, {last_column})) AS unwrapped"
        )
        .selectExpr(
            "*",
            f"int(pmod(unwrapped + {num_columns // 2}, {num_columns}) - {num_columns // 2}) AS gx",
        )
        .selectExpr(
            "*",
            f"struct((gx + 0.5D) * {step} AS lon, (gy + 0.5D) * {step} AS lat) AS node",
        )
        .withColumn("km", distance_km("site", "node"))
        .filter(f"km <= {double(radius_km)}")
        .selectExpr("*", f"1 / pow(greatest(km, {double(MIN_WEIGHT_KM)}), 2) AS weight")
    )
    return summarize(
        weighted_df,
        ["gx", "gy"],
        site_count="sum(copies)",
        nearest_km="min(km)",
        pm25="least(greatest(sum(total * weight) / sum(copies * weight), min(low)), max(high))",
    )


def find_hotspots(
    sites: DataFrame, threshold: float = MODERATE.upper_bound, radius_km: float = 10.0
) -> DataFrame:
    """Group sites above the threshold into hotspots by single-linkage clustering within ``radius_km``.

    Each hotspot is named after its first ``location`` in sort order.
    """
    exceedances_df = materialize(sites.filter(f"pm25 > {double(threshold)}"))
    clustered_df = cluster_by_distance(exceedances_df, "site", radius_km)
    hotspots_df = summarize(
        clustered_df,
        ["cluster"],
        hotspot="min(location)",
        site_count="count(*)",
        mean_pm25="avg(pm25)",
    )
    return join_lookup(clustered_df, hotspots_df, ["cluster"]).drop("site", "cluster")
