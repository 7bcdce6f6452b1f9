-- Rows whose non-null foreign key has no parent.
SELECT 'rooms' AS child_table, 'category_id' AS fk_column, id AS child_id, category_id AS missing_id FROM rooms WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM room_categories)
UNION ALL SELECT 'bookings', 'guest_id', id, guest_id FROM bookings WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT id FROM guests)
UNION ALL SELECT 'bookings', 'room_id', id, room_id FROM bookings WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms)
UNION ALL SELECT 'visitors', 'host_employee_id', id, host_employee_id FROM visitors WHERE host_employee_id IS NOT NULL AND host_employee_id NOT IN (SELECT id FROM employees)
UNION ALL SELECT 'visit_logs', 'host_employee_id', id, host_employee_id FROM visit_logs WHERE host_employee_id IS NOT NULL AND host_employee_id NOT IN (SELECT id FROM employees)
UNION ALL SELECT 'visit_logs', 'visitor_id', id, visitor_id FROM visit_logs WHERE visitor_id IS NOT NULL AND visitor_id NOT IN (SELECT id FROM visitors)
UNION ALL SELECT 'violations', 'vehicle_id', violation_id, vehicle_id FROM violations WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
UNION ALL SELECT 'violations', 'signal_id', violation_id, signal_id FROM violations WHERE signal_id IS NOT NULL AND signal_id NOT IN (SELECT signal_id FROM traffic_signals)
