-- The change with the highest seq sets each signal's status, also to null.
WITH last AS (
  SELECT signal_id, status FROM signal_changes
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY seq DESC) = 1)
SELECT s.signal_id, s.location, CASE WHEN c.signal_id IS NULL THEN s.status ELSE c.status END AS status
FROM traffic_signals s LEFT JOIN last c ON s.signal_id = c.signal_id
