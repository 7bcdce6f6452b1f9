-- Per guest: bookings, nights, spend and last check-in.
WITH stays AS (
  SELECT b.*, r.id IS NOT NULL AS room_known, CASE WHEN r.id IS NOT NULL THEN r.category_id END AS category_id,
         c.id IS NOT NULL AS category_known, c.name AS category_name,
         CAST(GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS BIGINT) AS nights,
         COALESCE(CAST(c.price_per_night * GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))) AS amount
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id LEFT JOIN room_categories c ON r.category_id = c.id
)
SELECT g.id AS guest_id, g.full_name, COUNT(s.id) AS bookings, CAST(COALESCE(SUM(s.nights), 0) AS BIGINT) AS nights,
       CAST(COALESCE(SUM(s.amount), 0) AS DECIMAL(38,2)) AS amount, MAX(s.check_in) AS last_check_in
FROM guests g LEFT JOIN stays s ON s.guest_id = g.id
GROUP BY g.id, g.full_name
