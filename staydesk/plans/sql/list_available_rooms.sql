-- Rooms whose availability flag is set.
SELECT * FROM rooms WHERE is_available
