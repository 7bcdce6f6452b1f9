-- Category prices after the tier discount.
WITH t AS (SELECT id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS tier, price_per_night FROM room_categories)
SELECT id, tier, CAST(price_per_night - price_per_night * CASE tier WHEN 'gold' THEN 0.20 WHEN 'silver' THEN 0.10 ELSE 0 END AS DECIMAL(38,4)) AS price FROM t
