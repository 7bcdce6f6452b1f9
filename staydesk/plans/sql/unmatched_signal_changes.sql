SELECT c.* FROM signal_changes c
WHERE NOT EXISTS (SELECT 1 FROM traffic_signals s WHERE s.signal_id = c.signal_id)
