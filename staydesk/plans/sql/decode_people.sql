-- Valid person records, each record once.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'people-topic'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d)
SELECT "partition", "offset", CAST(json_extract(j, '$.sno') AS INTEGER) AS sno,
       json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.city') AS city
FROM v
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.sno') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(json_extract(j, '$.sno') AS BIGINT) BETWEEN -2147483648 AND 2147483647
  AND json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.city') = 'VARCHAR'
