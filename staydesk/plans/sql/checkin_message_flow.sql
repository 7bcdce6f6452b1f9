-- Check-in requests that find booking, guest and room, each giving three messages.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'POST' AND path = '/api/kafka/booking'),
q AS (SELECT req_id, CAST(json_extract(j, '$.bookingId') AS BIGINT) AS booking_id FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT')),
e AS (SELECT q.req_id AS seq, g.email, m.room_number AS room FROM q JOIN bookings b ON b.id = q.booking_id
      JOIN guests g ON g.id = b.guest_id JOIN rooms m ON m.id = b.room_id)
SELECT seq, 'welcome' AS kind, email AS recipient, 'Welcome to the Hotel - Room ' || room AS subject,
       'Welcome! Your room ' || room || ' is ready. We hope you enjoy your stay.' AS body FROM e
UNION ALL
SELECT seq, 'wifi', email, 'WiFi Login Details', 'Connect to the guest network with login user_' || room || ' and password ask-at-reception.' FROM e
UNION ALL
SELECT seq, 'menu', email, 'Today''s Restaurant Menu', 'Room ' || room || ': today''s menu is served in the restaurant from 7:00 to 22:00.' FROM e
