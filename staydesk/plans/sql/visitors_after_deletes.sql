-- Visitors without those the delete requests removed (existing, unreferenced).
SELECT * FROM visitors
WHERE id NOT IN (
  SELECT TRY_CAST(regexp_extract(path, '^/api/visitors/([0-9]+)$', 1) AS BIGINT) FROM api_requests
  WHERE app = 'visitor' AND method = 'DELETE' AND regexp_matches(path, '^/api/visitors/[0-9]+$'))
OR id IN (SELECT visitor_id FROM visit_logs)
