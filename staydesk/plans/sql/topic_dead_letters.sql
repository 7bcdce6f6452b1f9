-- Rejected records of the three topics with the reason.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
           WHERE topic IN ('hotel_notifications', 'visitor_notifications', 'people-topic')),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
c AS (
  SELECT *, json_extract_string(j, '$.event') AS ev,
    json_type(j) = 'OBJECT' AS obj,
    json_type(j, '$.event') = 'VARCHAR' AS ev_str FROM v),
r AS (
  SELECT topic, "partition", "offset", ts, value,
    CASE
      WHEN obj IS NOT TRUE THEN 'invalid json'
      WHEN topic = 'hotel_notifications' AND NOT (COALESCE(ev_str, false) AND ev IN ('CHECK_IN', 'CHECK_OUT')) THEN 'unknown event type'
      WHEN topic = 'visitor_notifications' AND NOT (COALESCE(ev_str, false) AND ev IN ('VISITOR_CHECK_IN', 'VISITOR_CHECK_OUT')) THEN 'unknown event type'
      WHEN topic = 'hotel_notifications' AND NOT (
        COALESCE(json_type(j, '$.guest.id') = 'VARCHAR', false)
        AND (ev = 'CHECK_OUT' OR (COALESCE(json_type(j, '$.guest.email') = 'VARCHAR', false)
                                  AND COALESCE(json_type(j, '$.room.roomNumber') = 'VARCHAR', false)))) THEN 'invalid fields'
      WHEN topic = 'visitor_notifications' AND NOT COALESCE(json_type(j, '$.visitor') = 'OBJECT', false) THEN 'invalid fields'
      WHEN topic = 'people-topic' AND NOT (
        COALESCE(json_type(j, '$.sno') IN ('BIGINT', 'UBIGINT'), false)
        AND COALESCE(TRY_CAST(json_extract(j, '$.sno') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
        AND COALESCE(json_type(j, '$.name') = 'VARCHAR', false) AND COALESCE(json_type(j, '$.city') = 'VARCHAR', false)) THEN 'invalid fields'
    END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
