-- Application tables as camelCase JSON lines, null fields omitted; prices keep two fraction digits.
SELECT 'guests' AS table_name, id, CAST(json_merge_patch('{}', json_object('id', id, 'fullName', full_name, 'email', email, 'phone', phone, 'address', address, 'idProofPath', id_proof_path, 'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS json FROM guests
UNION ALL
SELECT 'bookings' AS table_name, id, CAST(json_merge_patch('{}', json_object('id', id, 'guestId', guest_id, 'roomId', room_id, 'checkIn', regexp_replace(strftime(check_in, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'checkOut', regexp_replace(strftime(check_out, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'status', status, 'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS json FROM bookings
UNION ALL
SELECT 'rooms' AS table_name, id, CAST(json_merge_patch('{}', json_object('id', id, 'roomNumber', room_number, 'floor', floor, 'categoryId', category_id, 'isAvailable', is_available, 'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS json FROM rooms
UNION ALL
SELECT 'room_categories' AS table_name, id, regexp_replace(CAST(json_merge_patch('{}', json_object('id', id, 'name', name, 'description', description, 'pricePerNight', '@@' || CAST(price_per_night AS VARCHAR) || '@@', 'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR), '"@@([^"]*)@@"', '\1') AS json FROM room_categories
UNION ALL
SELECT 'visitors' AS table_name, id, CAST(json_merge_patch('{}', json_object('id', id, 'fullName', full_name, 'email', email, 'phone', phone, 'purpose', purpose, 'hostEmployeeId', host_employee_id, 'idProof', id_proof, 'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS json FROM visitors
UNION ALL
SELECT 'employees' AS table_name, id, CAST(json_merge_patch('{}', json_object('id', id, 'fullName', full_name, 'email', email, 'phone', phone, 'departmentId', department_id, 'createdAt', regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'updatedAt', regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS json FROM employees
UNION ALL
SELECT 'visit_logs' AS table_name, id, CAST(json_merge_patch('{}', json_object('id', id, 'visitorId', visitor_id, 'hostEmployeeId', host_employee_id, 'checkIn', regexp_replace(strftime(check_in, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), 'checkOut', regexp_replace(strftime(check_out, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''))) AS VARCHAR) AS json FROM visit_logs
