SELECT class_id::BIGINT AS class_id, class_name, thai_label, color
FROM (VALUES
    (1, 'water', 'น้ำ', 'blue'),
    (2, 'urban', 'เมือง', 'red'),
    (3, 'agri', 'เกษตร', 'yellow'),
    (4, 'tree', 'ไม้ยืนต้น', 'green')
) AS scheme (class_id, class_name, thai_label, color)
