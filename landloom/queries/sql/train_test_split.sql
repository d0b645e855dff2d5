-- uses: samples
SELECT point_id, class_id, random_value, split FROM samples
