-- The last path segment as an id where it is a whole number.
SELECT req_id, regexp_extract(path, '([^/]*)$', 1) AS segment, TRY_CAST(regexp_extract(path, '([^/]*)$', 1) AS BIGINT) AS id
FROM api_requests
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[+-]?[0-9]+$') AND TRY_CAST(regexp_extract(path, '([^/]*)$', 1) AS BIGINT) IS NOT NULL
