-- The next 08:00 strictly after each hotel record and the whole seconds to wait.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'hotel_notifications'),
s AS (SELECT "partition", "offset", ts,
        CASE WHEN date_trunc('day', ts) + INTERVAL 8 HOUR > ts THEN date_trunc('day', ts) + INTERVAL 8 HOUR
             ELSE date_trunc('day', ts) + INTERVAL 32 HOUR END AS slot FROM d)
SELECT "partition", "offset", ts, slot, CAST((epoch_us(slot) - epoch_us(ts)) // 1000000 AS BIGINT) AS wait_seconds FROM s
