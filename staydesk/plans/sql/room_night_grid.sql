-- Every room crossed with every night from the first check-in date to the last check-out date.
WITH span AS (SELECT MIN(CAST(check_in AS DATE)) AS lo, MAX(CAST(check_out AS DATE)) AS hi FROM bookings),
nights AS (SELECT CAST(d AS DATE) AS night FROM span, generate_series(lo, hi - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d) WHERE lo < hi),
occ AS (SELECT DISTINCT room_id, CAST(d AS DATE) AS night
        FROM bookings, generate_series(CAST(check_in AS DATE), CAST(check_out AS DATE) - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
        WHERE CAST(check_out AS DATE) > CAST(check_in AS DATE))
SELECT r.id AS room_id, n.night, o.room_id IS NOT NULL AS occupied
FROM rooms r CROSS JOIN nights n LEFT JOIN occ o ON o.room_id = r.id AND o.night = n.night
