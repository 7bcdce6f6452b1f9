-- Bookings, nights and revenue per category and check-in month.
WITH stays AS (
  SELECT b.*, r.id IS NOT NULL AS room_known, CASE WHEN r.id IS NOT NULL THEN r.category_id END AS category_id,
         c.id IS NOT NULL AS category_known, c.name AS category_name,
         CAST(GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS BIGINT) AS nights,
         COALESCE(CAST(c.price_per_night * GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))) AS amount
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id LEFT JOIN room_categories c ON r.category_id = c.id
)
SELECT CAST(date_trunc('month', check_in) AS DATE) AS month, category_id, MIN(category_name) AS category_name,
       COUNT(*) AS bookings, CAST(SUM(nights) AS BIGINT) AS nights, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM stays WHERE category_known GROUP BY 1, 2
