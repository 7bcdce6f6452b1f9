-- Person records whose sno is a JSON integer, doubled.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'people-topic'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d)
SELECT "partition", "offset", 2 * CAST(json_extract(j, '$.sno') AS BIGINT) AS doubled
FROM v WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.sno') IN ('BIGINT', 'UBIGINT')
