-- Per visitor, the sorted visit ids and views of that list.
WITH l AS (SELECT visitor_id, list_sort(list(id)) AS visit_ids FROM visit_logs GROUP BY visitor_id)
SELECT visitor_id, visit_ids, CAST(len(visit_ids) AS INTEGER) AS size, visit_ids[1] AS first_id, visit_ids[-1] AS last_id,
       list_reverse(visit_ids) AS reversed, array_to_string(visit_ids, ',') AS joined
FROM l
