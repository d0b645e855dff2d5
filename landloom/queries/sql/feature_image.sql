-- uses: indexed(scaled(composite))
SELECT * EXCLUDE (clear_count) FROM composite_scaled_indexed
