-- One row per flight trip.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings)
SELECT trip_id, min(customer_id) AS customer_id, count(DISTINCT flight_number)::BIGINT AS legs,
       count(*)::BIGINT AS seats, min(departure_date) AS first_departure,
       max(departure_date) AS last_departure, sum(price)::BIGINT AS total_price,
       trip_id IN (SELECT trip_id FROM hotel_bookings) AS has_hotel
FROM flights GROUP BY trip_id
