-- Emails split into user and domain after dropping trailing '@'.
WITH c AS (
  SELECT 'guests' AS source_table, id, email FROM guests UNION ALL
  SELECT 'visitors', id, email FROM visitors UNION ALL SELECT 'employees', id, email FROM employees),
p AS (SELECT *, regexp_replace(email, '@+$', '') AS s FROM c),
q AS (SELECT *, CASE WHEN s = '' THEN 0 ELSE len(string_split(s, '@')) END AS n FROM p)
SELECT source_table, id, email,
  CASE WHEN n = 2 THEN string_split(s, '@')[1] END AS "user",
  CASE WHEN n = 2 THEN string_split(s, '@')[2] END AS domain,
  CASE WHEN email IS NULL THEN NULL ELSE n = 2 END AS valid,
  CASE WHEN n = 2 THEN string_split(s, '@')[1] || '@' || string_split(s, '@')[2] END AS rebuilt
FROM q
