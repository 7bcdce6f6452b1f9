-- Employees plus one row per valid create request, ids after the current maximum.
WITH r AS (SELECT req_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'visitor' AND method = 'POST' AND path = '/api/employees'),
ok AS (SELECT * FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.fullName') = 'VARCHAR' AND json_type(j, '$.email') = 'VARCHAR'
                         AND json_type(j, '$.phone') = 'VARCHAR' AND json_type(j, '$.departmentId') IN ('BIGINT', 'UBIGINT'))
SELECT * FROM employees
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM employees) + ROW_NUMBER() OVER (ORDER BY req_id),
       json_extract_string(j, '$.fullName'), json_extract_string(j, '$.email'), json_extract_string(j, '$.phone'),
       CAST(json_extract(j, '$.departmentId') AS BIGINT), received_at, received_at
FROM ok
