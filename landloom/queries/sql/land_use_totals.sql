-- uses: mapped_cells
SELECT class_id, class_name, thai_label, color, count(px) AS cell_count, coalesce(sum(hectares), 0) AS hectares,
    count(px) / nullif(sum(count(px)) OVER (), 0) AS share
FROM classes LEFT JOIN mapped_cells USING (class_id)
GROUP BY class_id, class_name, thai_label, color
