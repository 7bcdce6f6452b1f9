-- One entry or exit row per valid visitor message.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'visitor_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d)
SELECT "partition", "offset", ts,
       CASE json_extract_string(j, '$.event') WHEN 'VISITOR_CHECK_IN' THEN 'ENTERED' ELSE 'EXITED' END AS action,
       CASE WHEN json_type(j, '$.visitor.fullName') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.fullName') ELSE '' END AS visitor_name
FROM v
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
  AND json_extract_string(j, '$.event') IN ('VISITOR_CHECK_IN', 'VISITOR_CHECK_OUT')
  AND json_type(j, '$.visitor') = 'OBJECT'
