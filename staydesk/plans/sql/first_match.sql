-- Per guest, the lowest-id booking still checked in.
SELECT guest_id, id AS booking_id, room_id, check_in FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY guest_id ORDER BY id) AS rn FROM bookings WHERE status = 'CHECKED_IN') WHERE rn = 1
