-- Get-by-id requests for guests and bookings answered with the row as camelCase JSON (nulls omitted) or an error.
WITH g AS (
  SELECT id, CAST(json_merge_patch('{}', json_object(
    'id', id, 'fullName', full_name, 'email', email, 'phone', phone, 'address', address, 'idProofPath', id_proof_path,
    'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''),
    'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS row_json
  FROM guests),
b AS (
  SELECT id, CAST(json_merge_patch('{}', json_object(
    'id', id, 'guestId', guest_id, 'roomId', room_id,
    'checkIn', regexp_replace(strftime(check_in, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''),
    'checkOut', regexp_replace(strftime(check_out, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''),
    'status', status,
    'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''),
    'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS row_json
  FROM bookings),
r AS (
  SELECT req_id, CASE WHEN path LIKE '/api/guests/%' THEN 'Guest' ELSE 'Booking' END AS entity,
         TRY_CAST(regexp_extract(path, '/([0-9]+)$', 1) AS BIGINT) AS entity_id
  FROM api_requests
  WHERE app = 'hotel' AND method = 'GET' AND regexp_matches(path, '^/api/(guests|bookings)/[0-9]+$'))
SELECT r.req_id, r.entity, r.entity_id, COALESCE(g.id, b.id) IS NOT NULL AS found,
       CASE WHEN COALESCE(g.id, b.id) IS NULL THEN r.entity || ' not found' END AS error,
       COALESCE(g.row_json, b.row_json) AS row_json
FROM r LEFT JOIN g ON r.entity = 'Guest' AND g.id = r.entity_id LEFT JOIN b ON r.entity = 'Booking' AND b.id = r.entity_id
