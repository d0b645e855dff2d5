"""Build map legends and initial map views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.geometry import box_literal
from landloom.functions.land_classes import ClassScheme
from landloom.functions.pm25 import NO_DATA, BandScale
from landloom.operators.vector.areas import to_map_views
from landloom.settings import Box
from landloom.sources.namespace import create_literal_df
from landloom.sources.tables import LAND_USE_LEGEND, STATION_LEGEND


def build_station_legend(spark: SparkSession, scale: BandScale) -> DataFrame:
    """Return the station marker colours and labels, ranked from best to worst air quality with no-data last."""
    entries = [
        (rank, *band) for rank, band in enumerate((*scale.legend, NO_DATA), start=1)
    ]
    return create_literal_df(spark, entries, STATION_LEGEND.schema)


def build_land_use_legend(spark: SparkSession, scheme: ClassScheme) -> DataFrame:
    """Return the land-use classes in scheme order, with their labels and colours."""
    entries = [
        (cls.class_id, cls.name, cls.thai_label or cls.name, cls.color)
        for cls in scheme.classes
    ]
    return create_literal_df(spark, entries, LAND_USE_LEGEND.schema)


def build_map_view(spark: SparkSession, bbox: Box) -> DataFrame:
    """Return the centre, bounds and outline of a bounding box."""
    return to_map_views(
        spark.range(1, numPartitions=1).select(box_literal(bbox).alias("box"))
    )
