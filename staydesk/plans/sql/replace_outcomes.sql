-- Each valid booking replace request with whether its booking id exists.
WITH r AS (SELECT req_id, TRY_CAST(regexp_extract(path, '^/api/bookings/([0-9]+)$', 1) AS BIGINT) AS booking_id,
                  CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'PUT' AND regexp_matches(path, '^/api/bookings/[0-9]+$'))
SELECT req_id, booking_id, booking_id IN (SELECT id FROM bookings) AS matched FROM r
WHERE booking_id IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.status') = 'VARCHAR'
  AND json_type(j, '$.checkIn') = 'VARCHAR' AND json_type(j, '$.checkOut') = 'VARCHAR'
  AND regexp_matches(json_extract_string(j, '$.checkIn'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
  AND regexp_matches(json_extract_string(j, '$.checkOut'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
  AND TRY_CAST(json_extract_string(j, '$.checkIn') AS TIMESTAMP) IS NOT NULL
  AND TRY_CAST(json_extract_string(j, '$.checkOut') AS TIMESTAMP) IS NOT NULL
