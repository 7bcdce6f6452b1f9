-- Outcome of each guest delete request in log order.
WITH r AS (SELECT req_id, TRY_CAST(regexp_extract(path, '^/api/guests/([0-9]+)$', 1) AS BIGINT) AS guest_id FROM api_requests
           WHERE app = 'hotel' AND method = 'DELETE' AND regexp_matches(path, '^/api/guests/[0-9]+$')),
f AS (SELECT *, MIN(req_id) OVER (PARTITION BY guest_id) AS first_req FROM r)
SELECT req_id, guest_id,
  CASE WHEN guest_id NOT IN (SELECT id FROM guests) THEN 'not found'
       WHEN guest_id IN (SELECT guest_id FROM bookings) THEN 'referenced'
       WHEN req_id = first_req THEN 'deleted' ELSE 'not found' END AS outcome,
  CAST(CASE WHEN guest_id IN (SELECT id FROM guests) AND guest_id NOT IN (SELECT guest_id FROM bookings) AND req_id = first_req
            THEN 1 ELSE 0 END AS INTEGER) AS deleted_rows
FROM f WHERE guest_id IS NOT NULL
