"""Format Python values as Spark SQL literals."""

from __future__ import annotations


def double(value: float) -> str:
    """Format a DOUBLE literal. Spark would parse a bare ``0.1`` as a DECIMAL."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format a quoted and escaped STRING literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
