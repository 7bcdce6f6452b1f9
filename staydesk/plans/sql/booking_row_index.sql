-- Zero-based position of each booking among its guest's bookings by id.
SELECT id, guest_id, ROW_NUMBER() OVER (PARTITION BY guest_id ORDER BY id) - 1 AS "index" FROM bookings
