-- Room numbers left after removing one per checked-in booking of an existing room.
WITH have AS (SELECT room_number, COUNT(*) AS n FROM rooms GROUP BY 1),
taken AS (SELECT r.room_number, COUNT(*) AS n FROM bookings b JOIN rooms r ON r.id = b.room_id WHERE b.status = 'CHECKED_IN' GROUP BY 1)
SELECT h.room_number, CAST(h.n - COALESCE(t.n, 0) AS BIGINT) AS remaining
FROM have h LEFT JOIN taken t USING (room_number) WHERE h.n - COALESCE(t.n, 0) > 0
