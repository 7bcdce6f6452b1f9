-- Bookings with whole rows replaced by the latest valid replace request per id.
WITH r AS (SELECT req_id, TRY_CAST(regexp_extract(path, '^/api/bookings/([0-9]+)$', 1) AS BIGINT) AS bid,
                  CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'PUT' AND regexp_matches(path, '^/api/bookings/[0-9]+$')),
p AS (SELECT req_id, bid, CAST(json_extract(j, '$.guestId') AS BIGINT) AS guest_id, CAST(json_extract(j, '$.roomId') AS BIGINT) AS room_id,
             CASE WHEN regexp_matches(json_extract_string(j, '$.checkIn'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                  THEN TRY_CAST(json_extract_string(j, '$.checkIn') AS TIMESTAMP) END AS check_in,
             CASE WHEN regexp_matches(json_extract_string(j, '$.checkOut'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                  THEN TRY_CAST(json_extract_string(j, '$.checkOut') AS TIMESTAMP) END AS check_out,
             json_extract_string(j, '$.status') AS status
      FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.checkIn') = 'VARCHAR' AND json_type(j, '$.checkOut') = 'VARCHAR' AND json_type(j, '$.status') = 'VARCHAR'),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bid ORDER BY req_id DESC) AS rn FROM p WHERE check_in IS NOT NULL AND check_out IS NOT NULL)
SELECT b.id, COALESCE(w.guest_id, b.guest_id) AS guest_id, CASE WHEN w.bid IS NOT NULL THEN w.room_id ELSE b.room_id END AS room_id,
       CASE WHEN w.bid IS NOT NULL THEN w.check_in ELSE b.check_in END AS check_in,
       CASE WHEN w.bid IS NOT NULL THEN w.check_out ELSE b.check_out END AS check_out,
       CASE WHEN w.bid IS NOT NULL THEN w.status ELSE b.status END AS status,
       CASE WHEN w.bid IS NOT NULL THEN NULL ELSE b.created_at END AS created_at,
       CASE WHEN w.bid IS NOT NULL THEN NULL ELSE b.updated_at END AS updated_at
FROM bookings b LEFT JOIN (SELECT * FROM w WHERE rn = 1) w ON w.bid = b.id
