-- uses: indexed(scaled(observations))
SELECT scene_id, px, py, acquired, ndvi, evi, ndwi, ndbi FROM observations_scaled_indexed
