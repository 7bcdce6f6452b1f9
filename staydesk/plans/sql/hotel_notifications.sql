-- Welcome, Wi-Fi and menu messages per valid hotel check-in.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'hotel_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
e AS (SELECT "partition", "offset", json_extract_string(j, '$.guest.email') AS email, json_extract_string(j, '$.room.roomNumber') AS room
      FROM v WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
        AND json_extract_string(j, '$.event') IN ('CHECK_IN', 'CHECK_OUT') AND json_type(j, '$.guest.id') = 'VARCHAR'
        AND (json_extract_string(j, '$.event') = 'CHECK_OUT'
             OR (json_type(j, '$.guest.email') = 'VARCHAR' AND json_type(j, '$.room.roomNumber') = 'VARCHAR')) AND json_extract_string(j, '$.event') = 'CHECK_IN')
SELECT "partition", "offset", 'welcome' AS kind, email AS recipient, 'Welcome to the Hotel - Room ' || room AS subject,
       'Welcome! Your room ' || room || ' is ready. We hope you enjoy your stay.' AS body FROM e
UNION ALL
SELECT "partition", "offset", 'wifi', email, 'WiFi Login Details',
       'Connect to the guest network with login user_' || room || ' and password ask-at-reception.' FROM e
UNION ALL
SELECT "partition", "offset", 'menu', email, 'Today''s Restaurant Menu',
       'Room ' || room || ': today''s menu is served in the restaurant from 7:00 to 22:00.' FROM e
