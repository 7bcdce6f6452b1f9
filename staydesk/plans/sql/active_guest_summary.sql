-- Count of active guests and their ids in text order.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'hotel_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
e AS (SELECT "partition", "offset", ts, json_extract_string(j, '$.event') AS event, json_extract_string(j, '$.guest.id') AS guest_id
      FROM v
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
        AND json_extract_string(j, '$.event') IN ('CHECK_IN', 'CHECK_OUT') AND json_type(j, '$.guest.id') = 'VARCHAR'
        AND (json_extract_string(j, '$.event') = 'CHECK_OUT'
             OR (json_type(j, '$.guest.email') = 'VARCHAR' AND json_type(j, '$.room.roomNumber') = 'VARCHAR'))),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY guest_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM e),
a AS (SELECT guest_id FROM l WHERE rn = 1 AND event = 'CHECK_IN')
SELECT COUNT(*) AS active_count, COALESCE(string_agg(guest_id, ',' ORDER BY guest_id COLLATE "C"), '') AS guest_ids FROM a
