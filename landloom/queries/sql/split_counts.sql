-- uses: samples
SELECT class_id, count(*) AS sample_count, count(*) FILTER (split = 'train') AS train_count,
    count(*) FILTER (split = 'test') AS test_count
FROM samples
GROUP BY class_id
