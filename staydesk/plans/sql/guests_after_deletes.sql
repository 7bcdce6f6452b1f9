-- Guests without those the delete requests removed (existing, unreferenced).
SELECT * FROM guests
WHERE id NOT IN (
  SELECT TRY_CAST(regexp_extract(path, '^/api/guests/([0-9]+)$', 1) AS BIGINT) FROM api_requests
  WHERE app = 'hotel' AND method = 'DELETE' AND regexp_matches(path, '^/api/guests/[0-9]+$'))
OR id IN (SELECT guest_id FROM bookings)
