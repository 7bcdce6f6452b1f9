-- Bookings after accepted check-outs: CHECKED_OUT, stamped with the latest accepted request.
WITH r AS (SELECT req_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'POST' AND path = '/api/kafka/checkout'),
q AS (SELECT req_id, received_at, CAST(json_extract(j, '$.bookingId') AS BIGINT) AS booking_id FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT')),
ok AS (SELECT q.* FROM q JOIN bookings b ON b.id = q.booking_id JOIN guests g ON g.id = b.guest_id),
l AS (SELECT booking_id, arg_max(received_at, req_id) AS at FROM ok GROUP BY booking_id)
SELECT b.id, b.guest_id, b.room_id, b.check_in, b.check_out,
       CASE WHEN l.booking_id IS NOT NULL THEN 'CHECKED_OUT' ELSE b.status END AS status, b.created_at,
       CASE WHEN l.booking_id IS NOT NULL THEN l.at ELSE b.updated_at END AS updated_at
FROM bookings b LEFT JOIN l ON l.booking_id = b.id
