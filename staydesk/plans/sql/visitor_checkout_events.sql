-- VISITOR_CHECK_OUT payload for the visit each request closes, or an error.
WITH r AS (SELECT req_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'visitor' AND method = 'POST' AND path = '/api/kafka/checkout'),
q AS (SELECT req_id, received_at, CAST(json_extract(j, '$.visitorId') AS BIGINT) AS visitor_id FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT')),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY req_id) AS k FROM q),
o AS (SELECT id, visitor_id, check_in, ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY id) AS k FROM visit_logs WHERE check_out IS NULL),
m AS (SELECT k.*, v.id AS vid, v.full_name, o.id AS visit_log_id, o.check_in
      FROM k LEFT JOIN visitors v ON v.id = k.visitor_id LEFT JOIN o ON o.visitor_id = k.visitor_id AND o.k = k.k)
SELECT req_id, visitor_id,
  CASE WHEN vid IS NOT NULL THEN visit_log_id END AS visit_log_id,
  CASE WHEN vid IS NOT NULL AND visit_log_id IS NOT NULL THEN CAST(json_object(
    'event', 'VISITOR_CHECK_OUT', 'visitor', json_object('id', visitor_id, 'fullName', full_name),
    'visit', json_object('visitLogId', visit_log_id,
      'checkIn', regexp_replace(strftime(check_in, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''),
      'checkOut', regexp_replace(strftime(received_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) END AS payload,
  CASE WHEN vid IS NULL THEN 'Visitor not found' WHEN visit_log_id IS NULL THEN 'No active visit found for this visitor' END AS error
FROM m
