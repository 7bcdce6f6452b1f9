-- Distinct emails of guests and visitors.
SELECT email FROM guests UNION SELECT email FROM visitors
