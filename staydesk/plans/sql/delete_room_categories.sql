-- Outcome of deleting every category id the tables mention.
WITH req AS (SELECT id AS category_id FROM room_categories UNION SELECT category_id FROM rooms),
per AS (SELECT r.category_id, COUNT(*) AS n, MAX(CASE WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.room_id = r.id) THEN 1 ELSE 0 END) AS blocked
        FROM rooms r GROUP BY r.category_id)
SELECT q.category_id,
  CASE WHEN c.id IS NULL THEN 'not found' WHEN COALESCE(per.blocked, 0) = 1 THEN 'blocked' ELSE 'deleted' END AS outcome,
  CAST(CASE WHEN c.id IS NOT NULL AND COALESCE(per.blocked, 0) = 0 THEN COALESCE(per.n, 0) ELSE 0 END AS BIGINT) AS rooms_deleted
FROM req q LEFT JOIN room_categories c ON c.id = q.category_id LEFT JOIN per ON per.category_id = q.category_id
