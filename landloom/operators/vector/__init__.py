"""Vector transformations for map polygons, study areas and zone boundaries."""
