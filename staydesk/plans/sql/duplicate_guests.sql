-- Email keys held by two or more guests.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, COUNT(*) AS guests, MIN(id) AS keep_id, list_sort(list(id)) AS guest_ids
FROM guests GROUP BY 1 HAVING COUNT(*) >= 2
