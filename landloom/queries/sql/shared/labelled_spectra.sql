SELECT * FROM band_samples WHERE class_id BETWEEN 1 AND 4
