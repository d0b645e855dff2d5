"""Air-quality and land-use analytics on Apache Spark."""

from landloom.errors import MissingInputError, UnknownModelError
from landloom.functions.land_classes import ClassScheme, LandClass, TagRule
from landloom.functions.pm25 import BandScale
from landloom.settings import Box, Grid, LandUseSettings, Stretch
from landloom.sources.namespace import Namespace

__all__ = [
    "BandScale",
    "Box",
    "ClassScheme",
    "Grid",
    "LandClass",
    "LandUseSettings",
    "MissingInputError",
    "Namespace",
    "Stretch",
    "TagRule",
    "UnknownModelError",
]
