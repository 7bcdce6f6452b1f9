-- Rooms occupied per night.
WITH n AS (
  SELECT room_id, CAST(d AS DATE) AS night
  FROM bookings, generate_series(CAST(check_in AS DATE), CAST(check_out AS DATE) - INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
  WHERE CAST(check_out AS DATE) > CAST(check_in AS DATE))
SELECT night, COUNT(DISTINCT room_id) AS occupied_rooms, COUNT(*) AS bookings, (SELECT COUNT(*) FROM rooms) AS total_rooms,
       COUNT(DISTINCT room_id) / (SELECT COUNT(*) FROM rooms) AS occupancy
FROM n GROUP BY night
