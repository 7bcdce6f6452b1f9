-- The whole visit log, newest id first.
SELECT * FROM visit_logs ORDER BY id DESC
