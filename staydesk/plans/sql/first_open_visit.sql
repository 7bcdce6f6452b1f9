-- Per visitor with an open visit, the open visit with the lowest id.
SELECT visitor_id, id, host_employee_id, check_in FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY id) AS rn FROM visit_logs WHERE check_out IS NULL) WHERE rn = 1
