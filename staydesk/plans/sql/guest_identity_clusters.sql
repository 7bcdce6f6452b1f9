-- Guests linked by a shared normalised email or phone digits, grouped transitively; the cluster is its smallest id.
WITH RECURSIVE k AS (
  SELECT id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS key FROM guests
  UNION ALL
  SELECT id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM guests WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM k a JOIN k b ON a.key = b.key AND a.id <> b.id),
reach(id, node) AS (
  SELECT id, id FROM guests
  UNION
  SELECT r.id, e.dst FROM reach r JOIN edges e ON e.src = r.node),
c AS (SELECT id, MIN(node) AS cluster_id FROM reach GROUP BY id)
SELECT id AS guest_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS size FROM c
