-- Check-in text of valid booking requests parsed as yyyy-M-d HH:mm:ss[.fraction] and rendered as the database prints it.
WITH r AS (SELECT req_id, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
           WHERE app = 'hotel' AND method = 'POST' AND path = '/api/bookings'),
v AS (SELECT req_id, json_extract_string(j, '$.checkIn') AS t FROM r
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.guestId') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.roomId') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.checkIn') = 'VARCHAR' AND json_type(j, '$.checkOut') = 'VARCHAR'),
m AS (SELECT req_id, t, regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'f']) AS p
      FROM v),
p AS (SELECT req_id, t,
        CASE WHEN p.y <> '' THEN TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') || ' ' || p.h || ':' || p.mi || ':' || p.s AS TIMESTAMP)
             + to_microseconds(CAST(COALESCE(NULLIF(rpad(substr(p.f, 1, 6), 6, '0'), ''), '0') AS BIGINT)) END AS parsed
      FROM m)
SELECT req_id, t AS check_in_text, parsed, regexp_replace(strftime(parsed, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '') AS rendered FROM p
