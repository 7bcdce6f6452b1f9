-- The visit log after check-out requests close open visits in id order, one per request.
WITH r AS (SELECT req_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'visitor' AND method = 'POST' AND path = '/api/kafka/checkout'),
q AS (SELECT req_id, received_at, CAST(json_extract(j, '$.visitorId') AS BIGINT) AS visitor_id FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT')),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY req_id) AS k FROM q
      WHERE visitor_id IN (SELECT id FROM visitors)),
o AS (SELECT id, visitor_id, ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY id) AS k FROM visit_logs WHERE check_out IS NULL),
m AS (SELECT o.id, k.received_at FROM o JOIN k ON o.visitor_id = k.visitor_id AND o.k = k.k)
SELECT v.id, v.visitor_id, v.host_employee_id, v.check_in, COALESCE(m.received_at, v.check_out) AS check_out
FROM visit_logs v LEFT JOIN m ON m.id = v.id
