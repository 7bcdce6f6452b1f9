-- Amount plus the payment fee per booking.
WITH stays AS (
  SELECT b.*, r.id IS NOT NULL AS room_known, CASE WHEN r.id IS NOT NULL THEN r.category_id END AS category_id,
         c.id IS NOT NULL AS category_known, c.name AS category_name,
         CAST(GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS BIGINT) AS nights,
         COALESCE(CAST(c.price_per_night * GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))) AS amount
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id LEFT JOIN room_categories c ON r.category_id = c.id
), f AS (SELECT id, amount, CAST(CASE WHEN amount < 100 THEN 2 ELSE amount * 0.02 END AS DECIMAL(38,4)) AS fee FROM stays)
SELECT id, amount, fee, CAST(amount + fee AS DECIMAL(38,4)) AS total FROM f
