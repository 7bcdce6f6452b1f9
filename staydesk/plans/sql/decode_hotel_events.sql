-- Valid hotel check-in and check-out messages, each record once.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'hotel_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d)
SELECT "partition", "offset", ts, json_extract_string(j, '$.event') AS event,
       json_extract_string(j, '$.guest.id') AS guest_id,
       CASE WHEN json_extract_string(j, '$.event') = 'CHECK_IN' THEN json_extract_string(j, '$.guest.email') END AS email,
       CASE WHEN json_extract_string(j, '$.event') = 'CHECK_IN' THEN json_extract_string(j, '$.room.roomNumber') END AS room_number
FROM v
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
  AND json_extract_string(j, '$.event') IN ('CHECK_IN', 'CHECK_OUT')
  AND json_type(j, '$.guest.id') = 'VARCHAR'
  AND (json_extract_string(j, '$.event') = 'CHECK_OUT'
       OR (json_type(j, '$.guest.email') = 'VARCHAR' AND json_type(j, '$.room.roomNumber') = 'VARCHAR'))
