-- Rows, nulls and bad values (broken emails, dangling keys, check-out before check-in) per table and column.
SELECT 'guests' AS table_name, 'id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'full_name' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("full_name") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'email' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("email") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "email" IS NOT NULL AND NOT (CASE WHEN regexp_replace("email", '@+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace("email", '@+$', ''), '@')) END = 2) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'phone' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("phone") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'address' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("address") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'id_proof_path' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id_proof_path") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("created_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("updated_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM guests
UNION ALL
SELECT 'visitors' AS table_name, 'id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'full_name' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("full_name") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'email' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("email") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "email" IS NOT NULL AND NOT (CASE WHEN regexp_replace("email", '@+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace("email", '@+$', ''), '@')) END = 2) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'phone' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("phone") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'purpose' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("purpose") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'host_employee_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("host_employee_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "host_employee_id" IS NOT NULL AND "host_employee_id" NOT IN (SELECT id FROM employees) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'id_proof' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id_proof") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("created_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'visitors' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("updated_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visitors
UNION ALL
SELECT 'employees' AS table_name, 'id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'full_name' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("full_name") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'email' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("email") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "email" IS NOT NULL AND NOT (CASE WHEN regexp_replace("email", '@+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace("email", '@+$', ''), '@')) END = 2) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'phone' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("phone") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'department_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("department_id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("created_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("updated_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM employees
UNION ALL
SELECT 'bookings' AS table_name, 'id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'guest_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("guest_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "guest_id" IS NOT NULL AND "guest_id" NOT IN (SELECT id FROM guests) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'room_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("room_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "room_id" IS NOT NULL AND "room_id" NOT IN (SELECT id FROM rooms) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'check_in' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("check_in") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'check_out' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("check_out") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN check_out < check_in THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'status' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("status") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("created_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("updated_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM bookings
UNION ALL
SELECT 'rooms' AS table_name, 'id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'room_number' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("room_number") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'floor' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("floor") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'category_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("category_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "category_id" IS NOT NULL AND "category_id" NOT IN (SELECT id FROM room_categories) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'is_available' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("is_available") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("created_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'updated_at' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("updated_at") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM rooms
UNION ALL
SELECT 'visit_logs' AS table_name, 'id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visit_logs
UNION ALL
SELECT 'visit_logs' AS table_name, 'visitor_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("visitor_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "visitor_id" IS NOT NULL AND "visitor_id" NOT IN (SELECT id FROM visitors) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM visit_logs
UNION ALL
SELECT 'visit_logs' AS table_name, 'host_employee_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("host_employee_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "host_employee_id" IS NOT NULL AND "host_employee_id" NOT IN (SELECT id FROM employees) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM visit_logs
UNION ALL
SELECT 'visit_logs' AS table_name, 'check_in' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("check_in") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM visit_logs
UNION ALL
SELECT 'visit_logs' AS table_name, 'check_out' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("check_out") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN check_out < check_in THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM visit_logs
UNION ALL
SELECT 'violations' AS table_name, 'violation_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("violation_id") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM violations
UNION ALL
SELECT 'violations' AS table_name, 'vehicle_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("vehicle_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "vehicle_id" IS NOT NULL AND "vehicle_id" NOT IN (SELECT vehicle_id FROM vehicles) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM violations
UNION ALL
SELECT 'violations' AS table_name, 'signal_id' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("signal_id") AS BIGINT) AS nulls, CAST(COALESCE(SUM(CASE WHEN "signal_id" IS NOT NULL AND "signal_id" NOT IN (SELECT signal_id FROM traffic_signals) THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad FROM violations
UNION ALL
SELECT 'violations' AS table_name, 'violation_type' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("violation_type") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM violations
UNION ALL
SELECT 'violations' AS table_name, 'timestamp' AS column_name, COUNT(*) AS rows, CAST(COUNT(*) - COUNT("timestamp") AS BIGINT) AS nulls, CAST(COALESCE(0, 0) AS BIGINT) AS bad FROM violations
