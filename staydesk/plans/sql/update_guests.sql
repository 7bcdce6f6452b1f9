-- Guests with name and phone from their latest valid update request.
WITH r AS (SELECT req_id, TRY_CAST(regexp_extract(path, '^/api/guests/([0-9]+)$', 1) AS BIGINT) AS gid,
                  CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'PUT' AND regexp_matches(path, '^/api/guests/[0-9]+$')),
ok AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY gid ORDER BY req_id DESC) AS rn FROM r
       WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.phone') = 'VARCHAR')
SELECT g.id, COALESCE(json_extract_string(u.j, '$.name'), g.full_name) AS full_name, g.email,
       CASE WHEN u.gid IS NOT NULL THEN json_extract_string(u.j, '$.phone') ELSE g.phone END AS phone,
       g.address, g.id_proof_path, g.created_at, g.updated_at
FROM guests g LEFT JOIN (SELECT * FROM ok WHERE rn = 1) u ON u.gid = g.id
