-- uses: checked_points
SELECT class_id,
    count(*) FILTER (labelled = class_id) AS surveyed_count,
    count(*) FILTER (mapped = class_id) AS mapped_count,
    count(*) FILTER (labelled = class_id AND mapped = class_id) AS correct_count,
    correct_count / nullif(surveyed_count, 0) AS producer_accuracy,
    correct_count / nullif(mapped_count, 0) AS user_accuracy,
    2 * correct_count / nullif(surveyed_count + mapped_count, 0) AS f1
FROM classes LEFT JOIN checked_points ON true
GROUP BY class_id
