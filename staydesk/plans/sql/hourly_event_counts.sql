-- Records per hour, topic and event; rejected records count as 'invalid'.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
c AS (SELECT *, json_extract_string(j, '$.event') AS ev FROM v),
k AS (SELECT ts, topic, CASE
  WHEN topic = 'hotel_notifications' AND COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
        AND json_extract_string(j, '$.event') IN ('CHECK_IN', 'CHECK_OUT') AND json_type(j, '$.guest.id') = 'VARCHAR'
        AND (json_extract_string(j, '$.event') = 'CHECK_OUT'
             OR (json_type(j, '$.guest.email') = 'VARCHAR' AND json_type(j, '$.room.roomNumber') = 'VARCHAR')), false) THEN ev
  WHEN topic = 'visitor_notifications' AND COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
       AND ev IN ('VISITOR_CHECK_IN', 'VISITOR_CHECK_OUT') AND json_type(j, '$.visitor') = 'OBJECT', false) THEN ev
  WHEN topic = 'people-topic' AND COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.sno') IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract(j, '$.sno') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       AND json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.city') = 'VARCHAR', false) THEN 'person'
  ELSE 'invalid' END AS event FROM c)
SELECT date_trunc('hour', ts) AS window_start, topic, event, COUNT(*) AS records FROM k GROUP BY ALL
