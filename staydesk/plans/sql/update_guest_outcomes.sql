-- Each valid guest update request with whether its guest id exists.
WITH r AS (SELECT req_id, TRY_CAST(regexp_extract(path, '^/api/guests/([0-9]+)$', 1) AS BIGINT) AS guest_id,
                  CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'PUT' AND regexp_matches(path, '^/api/guests/[0-9]+$'))
SELECT req_id, guest_id, guest_id IN (SELECT id FROM guests) AS matched FROM r
WHERE guest_id IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.phone') = 'VARCHAR'
