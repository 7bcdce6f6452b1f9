-- Every logged request with its route, numeric path id, rejection reason and typed body fields.
WITH r AS (
  SELECT req_id, app, method || ' ' || regexp_replace(path, '/[0-9]+(/|$)', '/{id}\1', 'g') AS route,
         TRY_CAST(NULLIF(regexp_extract(path, '/([0-9]+)(/|$)', 1), '') AS BIGINT) AS path_id,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests),
e AS (
  SELECT *, CASE
    WHEN app = 'hotel' AND route = 'POST /api/bookings' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT (COALESCE(json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.guestId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: guestId' WHEN NOT (COALESCE(json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.roomId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: roomId' WHEN NOT COALESCE(json_type(j, '$.checkIn') = 'VARCHAR', false) THEN 'Missing or invalid field: checkIn' WHEN NOT COALESCE(json_type(j, '$.checkOut') = 'VARCHAR', false) THEN 'Missing or invalid field: checkOut' END
    WHEN app = 'hotel' AND route = 'PUT /api/bookings/{id}' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT (COALESCE(json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.guestId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: guestId' WHEN NOT (COALESCE(json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.roomId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: roomId' WHEN NOT COALESCE(json_type(j, '$.checkIn') = 'VARCHAR', false) THEN 'Missing or invalid field: checkIn' WHEN NOT COALESCE(json_type(j, '$.checkOut') = 'VARCHAR', false) THEN 'Missing or invalid field: checkOut' WHEN NOT COALESCE(json_type(j, '$.status') = 'VARCHAR', false) THEN 'Missing or invalid field: status' END
    WHEN app = 'hotel' AND route = 'POST /api/guests' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT COALESCE(json_type(j, '$.name') = 'VARCHAR', false) THEN 'Missing or invalid field: name' WHEN NOT COALESCE(json_type(j, '$.email') = 'VARCHAR', false) THEN 'Missing or invalid field: email' WHEN NOT COALESCE(json_type(j, '$.phone') = 'VARCHAR', false) THEN 'Missing or invalid field: phone' WHEN NOT COALESCE(json_type(j, '$.idProofPath') = 'VARCHAR', false) THEN 'Missing or invalid field: idProofPath' END
    WHEN app = 'hotel' AND route = 'PUT /api/guests/{id}' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT COALESCE(json_type(j, '$.name') = 'VARCHAR', false) THEN 'Missing or invalid field: name' WHEN NOT COALESCE(json_type(j, '$.phone') = 'VARCHAR', false) THEN 'Missing or invalid field: phone' END
    WHEN app = 'hotel' AND route = 'POST /api/kafka/booking' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT (COALESCE(json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.bookingId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: bookingId' END
    WHEN app = 'hotel' AND route = 'POST /api/kafka/checkout' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT (COALESCE(json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.bookingId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: bookingId' END
    WHEN app = 'hotel' AND route = 'POST /api/auth/login' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT COALESCE(json_type(j, '$.username') = 'VARCHAR', false) THEN 'Missing or invalid field: username' WHEN NOT COALESCE(json_type(j, '$.password') = 'VARCHAR', false) THEN 'Missing or invalid field: password' END
    WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT COALESCE(json_type(j, '$.fullName') = 'VARCHAR', false) THEN 'Missing or invalid field: fullName' WHEN NOT COALESCE(json_type(j, '$.email') = 'VARCHAR', false) THEN 'Missing or invalid field: email' WHEN NOT COALESCE(json_type(j, '$.phone') = 'VARCHAR', false) THEN 'Missing or invalid field: phone' WHEN NOT (COALESCE(json_type(j, '$.purpose') = 'VARCHAR', false) OR json_type(j, '$.purpose') IS NULL OR json_type(j, '$.purpose') = 'NULL') THEN 'Missing or invalid field: purpose' WHEN NOT ((COALESCE(json_type(j, '$.hostEmployeeId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.hostEmployeeId') AS BIGINT) IS NOT NULL) OR json_type(j, '$.hostEmployeeId') IS NULL OR json_type(j, '$.hostEmployeeId') = 'NULL') THEN 'Missing or invalid field: hostEmployeeId' WHEN NOT (COALESCE(json_type(j, '$.idProof') = 'VARCHAR', false) OR json_type(j, '$.idProof') IS NULL OR json_type(j, '$.idProof') = 'NULL') THEN 'Missing or invalid field: idProof' END
    WHEN app = 'visitor' AND route = 'POST /api/employees' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT COALESCE(json_type(j, '$.fullName') = 'VARCHAR', false) THEN 'Missing or invalid field: fullName' WHEN NOT COALESCE(json_type(j, '$.email') = 'VARCHAR', false) THEN 'Missing or invalid field: email' WHEN NOT COALESCE(json_type(j, '$.phone') = 'VARCHAR', false) THEN 'Missing or invalid field: phone' WHEN NOT (COALESCE(json_type(j, '$.departmentId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.departmentId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: departmentId' END
    WHEN app = 'visitor' AND route = 'POST /api/kafka/checkin' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT (COALESCE(json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.visitorId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: visitorId' END
    WHEN app = 'visitor' AND route = 'POST /api/kafka/checkout' THEN CASE WHEN COALESCE(json_type(j) <> 'OBJECT', true) THEN 'Invalid JSON' WHEN NOT (COALESCE(json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT'), false) AND TRY_CAST(json_extract(j, '$.visitorId') AS BIGINT) IS NOT NULL) THEN 'Missing or invalid field: visitorId' END
  END AS error FROM r)
SELECT req_id, app, route, path_id, error,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/bookings' THEN CASE WHEN json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.guestId') AS BIGINT) END WHEN app = 'hotel' AND route = 'PUT /api/bookings/{id}' THEN CASE WHEN json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.guestId') AS BIGINT) END END END AS BIGINT) AS guest_id,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/bookings' THEN CASE WHEN json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.roomId') AS BIGINT) END WHEN app = 'hotel' AND route = 'PUT /api/bookings/{id}' THEN CASE WHEN json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.roomId') AS BIGINT) END END END AS BIGINT) AS room_id,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/kafka/booking' THEN CASE WHEN json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.bookingId') AS BIGINT) END WHEN app = 'hotel' AND route = 'POST /api/kafka/checkout' THEN CASE WHEN json_type(j, '$.bookingId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.bookingId') AS BIGINT) END END END AS BIGINT) AS booking_id,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'visitor' AND route = 'POST /api/kafka/checkin' THEN CASE WHEN json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.visitorId') AS BIGINT) END WHEN app = 'visitor' AND route = 'POST /api/kafka/checkout' THEN CASE WHEN json_type(j, '$.visitorId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.visitorId') AS BIGINT) END END END AS BIGINT) AS visitor_id,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN json_type(j, '$.hostEmployeeId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.hostEmployeeId') AS BIGINT) END END END AS BIGINT) AS host_employee_id,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'visitor' AND route = 'POST /api/employees' THEN CASE WHEN json_type(j, '$.departmentId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.departmentId') AS BIGINT) END END END AS BIGINT) AS department_id,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/guests' THEN CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END WHEN app = 'hotel' AND route = 'PUT /api/guests/{id}' THEN CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN json_type(j, '$.fullName') = 'VARCHAR' THEN json_extract_string(j, '$.fullName') END WHEN app = 'visitor' AND route = 'POST /api/employees' THEN CASE WHEN json_type(j, '$.fullName') = 'VARCHAR' THEN json_extract_string(j, '$.fullName') END END END AS VARCHAR) AS full_name,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/guests' THEN CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END WHEN app = 'visitor' AND route = 'POST /api/employees' THEN CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END END END AS VARCHAR) AS email,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/guests' THEN CASE WHEN json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END WHEN app = 'hotel' AND route = 'PUT /api/guests/{id}' THEN CASE WHEN json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END WHEN app = 'visitor' AND route = 'POST /api/employees' THEN CASE WHEN json_type(j, '$.phone') = 'VARCHAR' THEN json_extract_string(j, '$.phone') END END END AS VARCHAR) AS phone,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/guests' THEN CASE WHEN json_type(j, '$.idProofPath') = 'VARCHAR' THEN json_extract_string(j, '$.idProofPath') END WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN json_type(j, '$.idProof') = 'VARCHAR' THEN json_extract_string(j, '$.idProof') END END END AS VARCHAR) AS id_proof,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'visitor' AND route = 'POST /api/visitors' THEN CASE WHEN json_type(j, '$.purpose') = 'VARCHAR' THEN json_extract_string(j, '$.purpose') END END END AS VARCHAR) AS purpose,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/bookings' THEN CASE WHEN json_type(j, '$.checkIn') = 'VARCHAR' THEN json_extract_string(j, '$.checkIn') END WHEN app = 'hotel' AND route = 'PUT /api/bookings/{id}' THEN CASE WHEN json_type(j, '$.checkIn') = 'VARCHAR' THEN json_extract_string(j, '$.checkIn') END END END AS VARCHAR) AS check_in_text,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/bookings' THEN CASE WHEN json_type(j, '$.checkOut') = 'VARCHAR' THEN json_extract_string(j, '$.checkOut') END WHEN app = 'hotel' AND route = 'PUT /api/bookings/{id}' THEN CASE WHEN json_type(j, '$.checkOut') = 'VARCHAR' THEN json_extract_string(j, '$.checkOut') END END END AS VARCHAR) AS check_out_text,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'PUT /api/bookings/{id}' THEN CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END END END AS VARCHAR) AS status,
  CAST(CASE WHEN error IS NULL THEN CASE WHEN app = 'hotel' AND route = 'POST /api/auth/login' THEN CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END END END AS VARCHAR) AS username
FROM e
