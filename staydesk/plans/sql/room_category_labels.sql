-- Each room with its category name or 'unknown'.
SELECT r.id AS room_id, r.category_id, COALESCE(c.name, 'unknown') AS category_name
FROM rooms r LEFT JOIN room_categories c ON c.id = r.category_id
