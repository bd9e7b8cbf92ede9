-- Seats of one flight and day held by two or more trips.
SELECT flight_number, departure_date, seat_number, count(DISTINCT trip_id)::BIGINT AS trips,
       min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM flight_bookings WHERE departure_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT trip_id) >= 2
