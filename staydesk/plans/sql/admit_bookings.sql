-- Booking requests decided in log order: a room goes to its first request with a known guest.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'POST' AND path = '/api/bookings'),
p AS (SELECT req_id, CAST(json_extract(j, '$.guestId') AS BIGINT) AS guest_id, CAST(json_extract(j, '$.roomId') AS BIGINT) AS room_id,
             CASE WHEN regexp_matches(json_extract_string(j, '$.checkIn'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                  THEN TRY_CAST(json_extract_string(j, '$.checkIn') AS TIMESTAMP) END AS check_in,
             CASE WHEN regexp_matches(json_extract_string(j, '$.checkOut'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                  THEN TRY_CAST(json_extract_string(j, '$.checkOut') AS TIMESTAMP) END AS check_out
      FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.checkIn') = 'VARCHAR' AND json_type(j, '$.checkOut') = 'VARCHAR'),
v AS (SELECT p.*, m.id AS room_known, m.is_available, g.id AS guest_known FROM p
      LEFT JOIN rooms m ON m.id = p.room_id LEFT JOIN guests g ON g.id = p.guest_id
      WHERE check_in IS NOT NULL AND check_out IS NOT NULL),
f AS (SELECT room_id, MIN(req_id) AS first_req FROM v WHERE room_known IS NOT NULL AND guest_known IS NOT NULL GROUP BY room_id),
e AS (SELECT v.*, CASE WHEN room_known IS NULL THEN 'Room not found'
                        WHEN NOT is_available THEN 'Room is not available for booking'
                        WHEN f.first_req IS NOT NULL AND v.req_id > f.first_req THEN 'Room is not available for booking'
                        WHEN guest_known IS NULL THEN 'Guest not found' END AS error
      FROM v LEFT JOIN f ON f.room_id = v.room_id)
SELECT req_id,
  CASE WHEN error IS NULL THEN (SELECT MAX(id) FROM bookings) + ROW_NUMBER() OVER (PARTITION BY error IS NULL ORDER BY req_id) END AS booking_id,
  guest_id, room_id, check_in, check_out, CASE WHEN error IS NULL THEN 'CHECKED_IN' END AS status, error
FROM e
