-- Visits of the visitors named by history requests.
SELECT r.req_id, v.id, v.visitor_id, v.host_employee_id, v.check_in, v.check_out
FROM api_requests r JOIN visit_logs v ON v.visitor_id = TRY_CAST(regexp_extract(r.path, '^/api/visitlogs/visitor/([0-9]+)$', 1) AS BIGINT)
WHERE r.app = 'visitor' AND r.method = 'GET' AND regexp_matches(r.path, '^/api/visitlogs/visitor/[0-9]+$')
