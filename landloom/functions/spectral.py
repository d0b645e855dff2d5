"""Satellite bands, quality bits and spectral indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import double

# Blue, green, red, near infrared and two short-wave infrared bands, then the indices derived from them.
BANDS = ("b2", "b3", "b4", "b8", "b11", "b12")
INDICES = ("ndvi", "evi", "ndwi", "ndbi")
FEATURES = BANDS + INDICES

# Quality bits for opaque cloud and cirrus, and the scale factor from digital numbers to reflectance.
CLOUD_BIT = 1 << 10
CIRRUS_BIT = 1 << 11
REFLECTANCE_PER_DN = 0.0001

# Division returns null when the divisor is within this tolerance of zero.
DIVISOR_EPSILON = 1e-9


def is_clear(quality: str) -> Column:
    """Return true if the quality bitmask is non-null and flags neither cloud nor cirrus."""
    return F.expr(f"{quality} IS NOT NULL AND {quality} & {CLOUD_BIT | CIRRUS_BIT} = 0")


def reflectances() -> dict[str, Column]:
    """Convert every band column from digital numbers to reflectance."""
    return {band: F.expr(f"{band} * {double(REFLECTANCE_PER_DN)}") for band in BANDS}


def normalized_difference(first: str, second: str) -> Column:
    """Compute ``(first - second) / (first + second)``; null for a negative input or a near-zero sum."""
    ratio = _safe_divide_sql(f"{first} - {second}", f"{first} + {second}")
    return F.expr(f"CASE WHEN {first} >= 0 AND {second} >= 0 THEN {ratio} END")


def enhanced_vegetation_index(nir: str, red: str, blue: str) -> Column:
    """Compute EVI (Huete et al. 2002). Its constant term assumes reflectance inputs, not digital numbers."""
    return F.expr(
        _safe_divide_sql(
            f"2.5D * ({nir} - {red})", f"{nir} + 6 * {red} - 7.5D * {blue} + 1"
        )
    )


def indices() -> dict[str, Column]:
    """Compute the vegetation, water and built-up indices from the reflectance columns."""
    return {
        "ndvi": normalized_difference("b8", "b4"),
        "evi": enhanced_vegetation_index(nir="b8", red="b4", blue="b2"),
        "ndwi": normalized_difference("b3", "b8"),
        "ndbi": normalized_difference("b11", "b8"),
    }


def display_channel(digital_number: str, black: float, white: float) -> Column:
    """Linearly stretch a band to 0..255 between two reflectances, rounding half up. Nulls are preserved."""
    low, span = (
        round(reflectance / REFLECTANCE_PER_DN, 6)
        for reflectance in (black, white - black)
    )
    level = f"floor((510D * ({digital_number} - {double(low)}) + {double(span)}) / {double(2 * span)})"
    return F.expr(
        f"CASE WHEN {digital_number} IS NOT NULL THEN int(least(greatest({level}, 0), 255)) END"
    )


def _safe_divide_sql(dividend: str, divisor: str) -> str:
    return f"({dividend}) / IF(abs({divisor}) > {double(DIVISOR_EPSILON)}, {divisor}, NULL)"
