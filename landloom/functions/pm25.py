"""PM2.5 health bands."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import double, text


class Band(NamedTuple):
    upper_bound: float | None
    color: str
    label: str


# Fallback bands for a reading with no value and for a station with no PM2.5 reading.
UNKNOWN = Band(None, "gray", "Unknown")
NO_DATA = Band(None, "gray", "No PM2.5 data")


@dataclass(frozen=True)
class BandScale:
    """Bands by ascending, inclusive upper bound. Null, NaN and values above the last bound are 'Unknown'."""

    bands: Sequence[Band]

    def __post_init__(self) -> None:
        object.__setattr__(self, "bands", tuple(Band(*band) for band in self.bands))
        bounds = [band.upper_bound for band in self.bands]
        if (
            not bounds
            or None in bounds
            or not all(a < b for a, b in pairwise([-math.inf, *bounds]))
        ):
            raise ValueError(f"The upper bounds of a scale must ascend, got {bounds}")
        if len({band.label for band in self.legend}) < len(self.legend):
            raise ValueError(
                f"The labels of a scale must differ from each other and from {UNKNOWN.label!r}"
            )

    @property
    def legend(self) -> tuple[Band, ...]:
        """The configured bands, followed by ``UNKNOWN``."""
        return (*self.bands, UNKNOWN)

    def rank(self, value: str) -> Column:
        """Return the 1-based legend index of a concentration's band."""
        return self._by_band(
            value, [str(rank) for rank in range(1, len(self.legend) + 1)]
        )

    def color(self, value: str) -> Column:
        """Return the marker colour for a concentration."""
        return self._by_band(value, [text(band.color) for band in self.legend])

    def label(self, value: str) -> Column:
        """Return the band label for a concentration."""
        return self._by_band(value, [text(band.label) for band in self.legend])

    def _by_band(self, value: str, results: Sequence[str]) -> Column:
        # Spark orders NaN above infinity, so it falls through to the ELSE branch, like null.
        branches = " ".join(
            f"WHEN {value} <= {double(band.upper_bound)} THEN {result}"
            for band, result in zip(self.bands, results)
        )
        return F.expr(f"CASE {branches} ELSE {results[-1]} END")


# Inclusive upper bounds in µg/m³, with each band's marker colour and label.
GOOD = Band(12.0, "green", "Good")
MODERATE = Band(35.4, "yellow", "Moderate")
SENSITIVE = Band(55.4, "orange", "Unhealthy (sensitive groups)")
UNHEALTHY = Band(150.4, "red", "Unhealthy")
VERY_UNHEALTHY = Band(250.4, "purple", "Very Unhealthy")
HAZARDOUS = Band(math.inf, "darkred", "Hazardous")

DEFAULT_SCALE = BandScale(
    (GOOD, MODERATE, SENSITIVE, UNHEALTHY, VERY_UNHEALTHY, HAZARDOUS)
)
