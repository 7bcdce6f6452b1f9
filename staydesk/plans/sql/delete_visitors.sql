-- Outcome of each visitor delete request in log order.
WITH r AS (SELECT req_id, TRY_CAST(regexp_extract(path, '^/api/visitors/([0-9]+)$', 1) AS BIGINT) AS visitor_id FROM api_requests
           WHERE app = 'visitor' AND method = 'DELETE' AND regexp_matches(path, '^/api/visitors/[0-9]+$')),
f AS (SELECT *, MIN(req_id) OVER (PARTITION BY visitor_id) AS first_req FROM r)
SELECT req_id, visitor_id,
  CASE WHEN visitor_id NOT IN (SELECT id FROM visitors) THEN 'not found'
       WHEN visitor_id IN (SELECT visitor_id FROM visit_logs) THEN 'referenced'
       WHEN req_id = first_req THEN 'deleted' ELSE 'not found' END AS outcome,
  CAST(CASE WHEN visitor_id IN (SELECT id FROM visitors) AND visitor_id NOT IN (SELECT visitor_id FROM visit_logs) AND req_id = first_req
            THEN 1 ELSE 0 END AS INTEGER) AS deleted_rows
FROM f WHERE visitor_id IS NOT NULL
