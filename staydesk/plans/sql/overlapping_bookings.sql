-- Pairs of bookings of the same room whose stays overlap.
SELECT a.room_id, a.id AS booking_a, b.id AS booking_b, GREATEST(a.check_in, b.check_in) AS overlap_start,
       LEAST(a.check_out, b.check_out) AS overlap_end
FROM bookings a JOIN bookings b ON a.room_id = b.room_id AND a.id < b.id
WHERE a.check_in < b.check_out AND b.check_in < a.check_out AND a.check_out > a.check_in AND b.check_out > b.check_in
