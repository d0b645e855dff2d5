"""Transformations of satellite pixels and derived maps. An image has one row per cell ``(px, py)``."""
