-- Host arrival notice and visitor Wi-Fi message per valid visitor check-in.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'visitor_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
e AS (SELECT "partition", "offset",
        CASE WHEN json_type(j, '$.visitor.fullName') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.fullName') ELSE '' END AS vname,
        CASE WHEN json_type(j, '$.visitor.email') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.email') ELSE '' END AS vemail,
        CASE WHEN json_type(j, '$.visitor.purpose') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.purpose') ELSE '' END AS purpose,
        CASE WHEN json_type(j, '$.host.name') = 'VARCHAR' THEN json_extract_string(j, '$.host.name') ELSE '' END AS hname,
        CASE WHEN json_type(j, '$.host.email') = 'VARCHAR' THEN json_extract_string(j, '$.host.email') ELSE '' END AS hemail
      FROM v WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
        AND json_extract_string(j, '$.event') = 'VISITOR_CHECK_IN' AND json_type(j, '$.visitor') = 'OBJECT')
SELECT "partition", "offset", 'host_notice' AS kind, hemail AS recipient, 'Visitor Arrival Notification' AS subject,
       'Dear ' || hname || ', your visitor ' || vname || ' has arrived. Purpose: ' || purpose || '.' AS body FROM e
UNION ALL
SELECT "partition", "offset", 'visitor_wifi', vemail, 'Temporary WiFi Access',
       'Hello ' || vname || ', use login visitor and password ask-at-front-desk for today''s visit.' FROM e
