-- Token counts of visitor purposes split on single spaces; trailing empty tokens dropped.
WITH p AS (SELECT purpose, rtrim(purpose, ' ') AS t FROM visitors WHERE purpose IS NOT NULL),
s AS (SELECT CASE WHEN purpose = '' THEN [''] WHEN t = '' THEN [] ELSE string_split(t, ' ') END AS toks FROM p)
SELECT tok AS token, COUNT(*) AS count FROM (SELECT unnest(toks) AS tok FROM s) GROUP BY tok
