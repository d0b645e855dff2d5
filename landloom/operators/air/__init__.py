"""Air-quality feed transformations. Stations are keyed by country and location, using exact string matching."""
