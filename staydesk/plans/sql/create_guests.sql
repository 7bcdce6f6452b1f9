-- Guests plus one row per valid create request, ids after the current maximum.
WITH r AS (SELECT req_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'POST' AND path = '/api/guests'),
ok AS (SELECT * FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.email') = 'VARCHAR'
                         AND json_type(j, '$.phone') = 'VARCHAR' AND json_type(j, '$.idProofPath') = 'VARCHAR')
SELECT * FROM guests
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM guests) + ROW_NUMBER() OVER (ORDER BY req_id),
       json_extract_string(j, '$.name'), json_extract_string(j, '$.email'), json_extract_string(j, '$.phone'),
       NULL, json_extract_string(j, '$.idProofPath'), received_at, NULL
FROM ok
