-- Known vehicles with at least three violations.
SELECT a.vehicle_id, x.license_plate, x.owner_name, lower(regexp_replace(x.vehicle_type, '^\s+|\s+$', '', 'g')) AS vehicle_type,
       a.violations, a.first_at, a.last_at
FROM (SELECT vehicle_id, COUNT(*) AS violations, MIN("timestamp") AS first_at, MAX("timestamp") AS last_at
      FROM violations WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING COUNT(*) >= 3) a
JOIN vehicles x ON x.vehicle_id = a.vehicle_id
