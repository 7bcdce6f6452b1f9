-- Valid visitor messages; text fields default to '' and ids to null when not of their JSON type.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'visitor_notifications'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d)
SELECT "partition", "offset", ts, json_extract_string(j, '$.event') AS event,
  CASE WHEN json_type(j, '$.visitor.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.visitor.id') AS BIGINT) END AS visitor_id,
  CASE WHEN json_type(j, '$.visitor.fullName') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.fullName') ELSE '' END AS visitor_name,
  CASE WHEN json_type(j, '$.visitor.email') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.email') ELSE '' END AS visitor_email,
  CASE WHEN json_type(j, '$.visitor.purpose') = 'VARCHAR' THEN json_extract_string(j, '$.visitor.purpose') ELSE '' END AS purpose,
  CASE WHEN json_type(j, '$.host.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.host.id') AS BIGINT) END AS host_id,
  CASE WHEN json_type(j, '$.host.name') = 'VARCHAR' THEN json_extract_string(j, '$.host.name') ELSE '' END AS host_name,
  CASE WHEN json_type(j, '$.host.email') = 'VARCHAR' THEN json_extract_string(j, '$.host.email') ELSE '' END AS host_email
FROM v
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
  AND json_extract_string(j, '$.event') IN ('VISITOR_CHECK_IN', 'VISITOR_CHECK_OUT')
  AND json_type(j, '$.visitor') = 'OBJECT'
