-- Per guest, suffix sums of nights in id order, seed 0 last.
WITH stays AS (
  SELECT b.*, r.id IS NOT NULL AS room_known, CASE WHEN r.id IS NOT NULL THEN r.category_id END AS category_id,
         c.id IS NOT NULL AS category_known, c.name AS category_name,
         CAST(GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS BIGINT) AS nights,
         COALESCE(CAST(c.price_per_night * GREATEST(date_diff('day', CAST(b.check_in AS DATE), CAST(b.check_out AS DATE)), 0) AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))) AS amount
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id LEFT JOIN room_categories c ON r.category_id = c.id
)
SELECT guest_id, ROW_NUMBER() OVER (PARTITION BY guest_id ORDER BY id) AS position,
       CAST(COALESCE(SUM(nights) OVER (PARTITION BY guest_id ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS BIGINT) AS remaining_total
FROM stays
UNION ALL
SELECT guest_id, 0, CAST(SUM(nights) AS BIGINT) FROM stays GROUP BY guest_id
