-- Every guest and visitor email.
SELECT 'guest' AS source, id, email FROM guests UNION ALL SELECT 'visitor', id, email FROM visitors
