SELECT *, CASE lower(scale) WHEN 'c' THEN value * 9 / 5 + 32 WHEN 'f' THEN (value - 32) * 5 / 9 ELSE value END AS converted
FROM readings
