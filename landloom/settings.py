"""Immutable settings shared by the jobs."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from datetime import date

from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme
from landloom.functions.spectral import BANDS

METRES_PER_DEGREE = 111319.49


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees of longitude and latitude, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if (
            not all(map(math.isfinite, astuple(self)))
            or self.west > self.east
            or self.south > self.north
        ):
            raise ValueError(
                f"A box needs finite edges with west <= east and south <= north, got {self}"
            )


@dataclass(frozen=True)
class CellRange:
    """A rectangular range of grid cells, with inclusive bounds."""

    min_px: int
    min_py: int
    max_px: int
    max_py: int


@dataclass(frozen=True)
class Grid:
    """The lon/lat grid of the source imagery. From the origin, ``px`` increases eastward and ``py`` southward."""

    west: float = 100.45
    north: float = 14.45
    cell_metres: float = 10.0

    @property
    def cell_degrees(self) -> float:
        return self.cell_metres / METRES_PER_DEGREE

    def cells_within(self, bbox: Box) -> CellRange:
        """Return the range of cells whose centres lie within the bounding box."""
        return CellRange(
            min_px=math.ceil((bbox.west - self.west) / self.cell_degrees - 0.5),
            min_py=math.ceil((self.north - bbox.north) / self.cell_degrees - 0.5),
            max_px=math.floor((bbox.east - self.west) / self.cell_degrees - 0.5),
            max_py=math.floor((self.north - bbox.south) / self.cell_degrees - 0.5),
        )


@dataclass(frozen=True)
class Stretch:
    """An RGB contrast stretch: the band for each channel and the reflectance values that map to 0 and 255."""

    red: str = "b4"
    green: str = "b3"
    blue: str = "b2"
    black: float = 0.0
    white: float = 0.3

    def __post_init__(self) -> None:
        if (
            not {self.red, self.green, self.blue} <= set(BANDS)
            or not -math.inf < self.black < self.white < math.inf
        ):
            raise ValueError(
                f"A stretch needs three of the bands {BANDS} and finite black < white, got {self}"
            )


@dataclass(frozen=True)
class LandUseSettings:
    """All parameters for producing a land-use map, shared by every stage of the workflow."""

    aoi: Box = Box(west=100.45, south=14.25, east=100.65, north=14.45)
    grid: Grid = Grid()

    # Only scenes dated in [start_date, end_date) with cloud cover below max_cloud_pct are used.
    start_date: date = date(2023, 1, 1)
    end_date: date = date(2023, 12, 31)
    max_cloud_pct: float = 20.0

    scheme: ClassScheme = DEFAULT_SCHEME
    stretch: Stretch = Stretch()
    quota: int = 200
    seed: int = 42

    model_version: str = "rf_v1"
    train_fraction: float = 0.7
    tree_count: int = 100
    # 30 is the maximum supported depth. Split candidates come from max_bins quantiles of each feature.
    max_depth: int = 30
    max_bins: int = 256
    # Fraction of training rows sampled with replacement per tree, and number of features considered per split.
    bag_fraction: float = 0.5
    features_per_split: int = 3

    # model_dir overrides the job's model store. map_dir supplies an existing classified layer to analyse instead of
    # rerunning classification. Either can point to a workflow's output directory.
    model_dir: str | None = None
    map_dir: str | None = None

    def __post_init__(self) -> None:
        if self.start_date >= self.end_date:
            raise ValueError("start_date must lie before end_date")
        if not (0 < self.train_fraction <= 1 and 0 < self.bag_fraction <= 1):
            raise ValueError(
                "train_fraction and bag_fraction must be above 0 and at most 1"
            )
        if (
            min(self.quota, self.tree_count, self.max_depth, self.features_per_split)
            < 1
        ):
            raise ValueError(
                "quota, tree_count, max_depth and features_per_split must be at least 1"
            )
        if self.max_depth > 30 or self.max_bins < 2:
            raise ValueError("max_depth must be at most 30, and max_bins at least 2")

    @property
    def cells(self) -> CellRange:
        """The grid cells of the area of interest."""
        return self.grid.cells_within(self.aoi)


DEFAULTS = LandUseSettings()

# Default country and viewport for the station map.
DEFAULT_COUNTRY = "TH"
DEFAULT_COUNTRY_VIEW = Box(west=97.3, south=5.6, east=105.7, north=20.5)
