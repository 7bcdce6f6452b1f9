-- Visits, open visits and closed minutes per host and day.
SELECT v.host_employee_id, CAST(v.check_in AS DATE) AS day, e.full_name AS host_name, COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE v.check_out IS NULL) AS open_visits,
       CAST(COALESCE(SUM(CASE WHEN v.check_out >= v.check_in THEN floor(epoch_us(v.check_out - v.check_in) / 60000000) END), 0) AS BIGINT) AS minutes
FROM visit_logs v LEFT JOIN employees e ON e.id = v.host_employee_id
GROUP BY v.host_employee_id, CAST(v.check_in AS DATE), e.full_name
