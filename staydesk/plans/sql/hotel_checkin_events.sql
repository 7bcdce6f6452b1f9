-- CHECK_IN payload or the first failing lookup per valid check-in request.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'POST' AND path = '/api/kafka/booking'),
q AS (SELECT req_id, CAST(json_extract(j, '$.bookingId') AS BIGINT) AS booking_id FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT'))
SELECT q.req_id, q.booking_id,
  CASE WHEN b.id IS NOT NULL AND g.id IS NOT NULL AND m.id IS NOT NULL
       THEN CAST(json_object('event', 'CHECK_IN', 'guest', json_object('id', CAST(b.guest_id AS VARCHAR), 'email', g.email),
                             'room', json_object('roomNumber', m.room_number)) AS VARCHAR) END AS payload,
  CASE WHEN b.id IS NULL THEN 'Booking not found' WHEN g.id IS NULL THEN 'Guest not found' WHEN m.id IS NULL THEN 'Room not found' END AS error
FROM q LEFT JOIN bookings b ON b.id = q.booking_id LEFT JOIN guests g ON g.id = b.guest_id LEFT JOIN rooms m ON m.id = b.room_id
