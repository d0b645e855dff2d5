-- uses: meetings(aoi), classes
SELECT *, point_count <> 200 AS off_quota, (sum(point_count) OVER ())::BIGINT AS total_points
FROM (
    SELECT class_id, class_name, count(feature_id) AS candidate_count, least(count(feature_id), 200) AS point_count
    FROM classes LEFT JOIN aoi_meetings USING (class_id)
    GROUP BY class_id, class_name
)
