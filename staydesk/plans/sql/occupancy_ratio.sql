-- Average nights per booking for each room, with an error for rooms without bookings.
WITH stays AS (
  SELECT b.*, r.id IS NOT NULL AS room_known, CASE WHEN r.id IS NOT NULL THEN r.category_id END AS category_id,
         c.id IS NOT NULL AS category_known, c.name AS category_name,
         CAST(GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS BIGINT) AS nights,
         COALESCE(CAST(c.price_per_night * GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))) AS amount
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id LEFT JOIN room_categories c ON r.category_id = c.id
), per AS (SELECT room_id, SUM(nights) AS a, COUNT(*) AS b FROM stays GROUP BY room_id)
SELECT r.id AS room_id,
       CASE WHEN COALESCE(b, 0) > 0 THEN CAST(a AS DOUBLE) / b END AS ratio,
       CAST(CASE WHEN COALESCE(b, 0) > 0 THEN a // b ELSE -1 END AS BIGINT) AS int_ratio,
       CASE WHEN COALESCE(b, 0) = 0 THEN 'Division by zero' END AS error
FROM rooms r LEFT JOIN per ON per.room_id = r.id
