-- Staged check of the person number: invalid text, then zero, else 100 div it.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'people-topic'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM d),
t AS (SELECT "partition", "offset",
        CASE WHEN json_type(j, '$.sno') = 'VARCHAR' THEN json_extract_string(j, '$.sno') ELSE CAST(json_extract(j, '$.sno') AS VARCHAR) END AS text
      FROM v WHERE json_type(j) = 'OBJECT' AND json_extract(j, '$.sno') IS NOT NULL),
n AS (SELECT *, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS INTEGER) END AS n FROM t)
SELECT "partition", "offset", text, CASE WHEN n IS NOT NULL AND n <> 0 THEN CAST(100 // n AS INTEGER) END AS result,
       CASE WHEN n IS NULL THEN 'Invalid number' WHEN n = 0 THEN 'Division by zero' END AS error
FROM n
