"""Build the marker layer for the station map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.mercator import MAX_ZOOM, mercator_tile, in_mercator_bounds
from landloom.functions.pm25 import DEFAULT_SCALE, NO_DATA, BandScale
from landloom.functions.popups import popup, popup_row
from landloom.operators.air.latest import IS_MAPPABLE
from landloom.operators.relational import summarize

MARKER_KEYS = ["location", "city", "latitude", "longitude"]


def build_station_markers(
    latest_readings: DataFrame, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Build one marker per station and position, coloured by PM2.5 band, with a tooltip and a popup of all readings.

    A station that has moved can have several markers. Stations without a city or coordinates are excluded. Each marker
    includes at most one latest reading per pollutant.
    """
    stations = summarize(
        latest_readings.filter(IS_MAPPABLE).withColumn(
            "table_row", popup_row("pollutant", "value", "unit", "timestamp")
        ),
        MARKER_KEYS,
        reading_count="count(*)",
        pm25="max(value) FILTER (WHERE pollutant = 'pm25')",
        has_pm25="bool_or(pollutant <=> 'pm25')",
        table_rows="listagg(table_row) WITHIN GROUP (ORDER BY pollutant NULLS LAST)",
    )
    has_pm25 = F.col("has_pm25")
    banded = stations.withColumns(
        {
            "color": F.when(has_pm25, scale.color("pm25")).otherwise(NO_DATA.color),
            "label": F.when(has_pm25, scale.label("pm25")).otherwise(NO_DATA.label),
        }
    )
    text_columns = {
        "tooltip": F.expr("location || ' (' || label || ')'"),
        "popup": popup("location", "city", "table_rows"),
    }
    return banded.withColumns(text_columns).drop("has_pm25", "table_rows")


def cluster_markers(markers: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Compute the marker count and mean position per map tile at each zoom level."""
    tiled = (
        markers.filter(in_mercator_bounds("longitude", "latitude"))
        .withColumns(mercator_tile("longitude", "latitude", max_zoom))
        .selectExpr(
            "latitude",
            "longitude",
            "x",
            "y",
            f"explode(sequence(0, {max_zoom})) AS zoom",
        )
        .selectExpr(
            "*",
            *(
                f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}"
                for axis in "xy"
            ),
        )
    )
    return summarize(
        tiled,
        ["zoom", "tile_x", "tile_y"],
        marker_count="count(*)",
        latitude="avg(latitude)",
        longitude="avg(longitude)",
    )
