WITH o AS (SELECT room_id, count(*) AS n FROM bookings WHERE status = 'CHECKED_IN' GROUP BY room_id)
SELECT r.id AS room_id, r.room_number, r.is_available AS was_available, coalesce(o.n, 0) AS open_bookings
FROM rooms r LEFT JOIN o ON o.room_id = r.id
WHERE r.is_available IS DISTINCT FROM (o.n IS NULL)
