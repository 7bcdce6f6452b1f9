-- One row per (topic, partition, offset).
SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
