-- VISITOR_CHECK_IN payload or the first failing lookup per valid visitor check-in request.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'visitor' AND method = 'POST' AND path = '/api/kafka/checkin'),
q AS (SELECT req_id, CAST(json_extract(j, '$.visitorId') AS BIGINT) AS visitor_id FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT'))
SELECT q.req_id, q.visitor_id,
  CASE WHEN v.id IS NOT NULL AND v.host_employee_id IS NOT NULL AND e.id IS NOT NULL THEN CAST(json_object(
    'event', 'VISITOR_CHECK_IN',
    'visitor', json_object('id', v.id, 'fullName', v.full_name, 'email', v.email, 'phone', v.phone, 'purpose', v.purpose, 'idProof', v.id_proof),
    'host', json_object('id', e.id, 'name', e.full_name, 'email', e.email, 'departmentId', e.department_id)) AS VARCHAR) END AS payload,
  CASE WHEN v.id IS NULL THEN 'Visitor not found' WHEN v.host_employee_id IS NULL THEN 'hostEmployeeId not provided'
       WHEN e.id IS NULL THEN 'Host employee not found' END AS error
FROM q LEFT JOIN visitors v ON v.id = q.visitor_id LEFT JOIN employees e ON e.id = v.host_employee_id
