-- First failing rule per login request.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE method = 'POST' AND path = '/api/auth/login'),
c AS (SELECT req_id, j, json_type(j) = 'OBJECT' AND json_type(j, '$.username') = 'VARCHAR'
                        AND json_type(j, '$.password') = 'VARCHAR' AS ok FROM r)
SELECT req_id, CASE WHEN ok THEN json_extract_string(j, '$.username') END AS username,
       CASE WHEN ok IS NOT TRUE THEN 'Invalid request'
            WHEN length(json_extract_string(j, '$.username')) = 0 THEN 'Username missing'
            WHEN length(json_extract_string(j, '$.password')) = 0 THEN 'Password missing' END AS error
FROM c
