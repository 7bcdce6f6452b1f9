-- Purposes stripped of edge control characters, lower-cased, first character upper-cased.
WITH p AS (SELECT id, purpose, lower(regexp_replace(purpose, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t FROM visitors)
SELECT id, purpose, upper(substr(t, 1, 1)) || substr(t, 2) AS clean_purpose FROM p
