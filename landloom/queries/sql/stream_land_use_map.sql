-- uses: land_use_map
SELECT px, py, clear_count, ndvi, class_id FROM composite_scaled_indexed LEFT JOIN land_use_map USING (px, py)
