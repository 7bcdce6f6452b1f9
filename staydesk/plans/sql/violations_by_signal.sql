-- Violations and distinct vehicles per signal and normalised type.
WITH v AS (SELECT signal_id, lower(regexp_replace(violation_type, '^\s+|\s+$', '', 'g')) AS violation_type, vehicle_id FROM violations)
SELECT v.signal_id, s.location, v.violation_type, COUNT(*) AS violations, COUNT(DISTINCT v.vehicle_id) AS vehicles
FROM v LEFT JOIN traffic_signals s ON s.signal_id = v.signal_id GROUP BY v.signal_id, s.location, v.violation_type
