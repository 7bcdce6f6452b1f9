-- For each daily 08:00 up to the latest record, the guests whose last earlier hotel event is a check-in.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'hotel_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
e AS (SELECT "partition", "offset", ts, json_extract_string(j, '$.event') AS event, json_extract_string(j, '$.guest.id') AS guest_id,
             json_extract_string(j, '$.guest.email') AS email, json_extract_string(j, '$.room.roomNumber') AS room_number
      FROM v WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
        AND json_extract_string(j, '$.event') IN ('CHECK_IN', 'CHECK_OUT') AND json_type(j, '$.guest.id') = 'VARCHAR'
        AND (json_extract_string(j, '$.event') = 'CHECK_OUT'
             OR (json_type(j, '$.guest.email') = 'VARCHAR' AND json_type(j, '$.room.roomNumber') = 'VARCHAR'))),
ticks AS (SELECT t AS tick FROM generate_series(
            (SELECT CASE WHEN date_trunc('day', MIN(ts)) + INTERVAL 8 HOUR > MIN(ts) THEN date_trunc('day', MIN(ts)) + INTERVAL 8 HOUR
                         ELSE date_trunc('day', MIN(ts)) + INTERVAL 32 HOUR END FROM e),
            (SELECT MAX(ts) FROM topic_records), INTERVAL 1 DAY) AS g(t)),
s AS (SELECT t.tick, e.*, ROW_NUMBER() OVER (PARTITION BY t.tick, e.guest_id ORDER BY e.ts DESC, e."partition" DESC, e."offset" DESC) AS rn
      FROM ticks t JOIN e ON e.ts < t.tick)
SELECT tick, guest_id, email AS recipient, room_number, 'Today''s Restaurant Menu' AS subject,
       'Good morning! Room ' || room_number || ': today''s menu is ready in the restaurant.' AS body
FROM s WHERE rn = 1 AND event = 'CHECK_IN'
