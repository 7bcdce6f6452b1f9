-- Signal labels from the trimmed, lower-cased status.
SELECT signal_id, status, CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
  WHEN 'green' THEN 'go' WHEN 'yellow' THEN 'caution' WHEN 'red' THEN 'stop' ELSE 'unknown' END AS label
FROM traffic_signals
