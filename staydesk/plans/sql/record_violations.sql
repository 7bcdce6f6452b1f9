-- Violation reports checked against vehicles and signals.
SELECT v.violation_id, v.vehicle_id, v.signal_id, v.violation_type, v."timestamp",
  CASE WHEN v.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles x WHERE x.vehicle_id = v.vehicle_id) THEN 'Unknown vehicle'
       WHEN v.signal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM traffic_signals s WHERE s.signal_id = v.signal_id) THEN 'Unknown signal' END AS error
FROM violations v
