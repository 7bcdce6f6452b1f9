-- Visitor registrations in log order: new ids for accepted ones, a new visit when a host is named.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'visitor' AND method = 'POST' AND path = '/api/visitors'),
p AS (SELECT req_id, CASE WHEN json_type(j, '$.hostEmployeeId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.hostEmployeeId') AS BIGINT) END AS host
      FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.fullName') = 'VARCHAR' AND json_type(j, '$.email') = 'VARCHAR'
        AND json_type(j, '$.phone') = 'VARCHAR'
        AND (json_type(j, '$.purpose') IS NULL OR json_type(j, '$.purpose') IN ('VARCHAR', 'NULL'))
        AND (json_type(j, '$.hostEmployeeId') IS NULL OR json_type(j, '$.hostEmployeeId') IN ('BIGINT', 'UBIGINT', 'NULL'))
        AND (json_type(j, '$.idProof') IS NULL OR json_type(j, '$.idProof') IN ('VARCHAR', 'NULL'))),
e AS (SELECT p.*, CASE WHEN host IS NOT NULL AND host NOT IN (SELECT id FROM employees) THEN 'Host employee not found' END AS error FROM p),
a AS (SELECT *, CASE WHEN error IS NULL THEN ROW_NUMBER() OVER (PARTITION BY error IS NULL ORDER BY req_id) END AS vr,
                CASE WHEN error IS NULL AND host IS NOT NULL THEN ROW_NUMBER() OVER (PARTITION BY error IS NULL AND host IS NOT NULL ORDER BY req_id) END AS lr
      FROM e)
SELECT req_id, (SELECT MAX(id) FROM visitors) + vr AS visitor_id, (SELECT MAX(id) FROM visit_logs) + lr AS visit_log_id,
       host AS host_employee_id, error
FROM a
