-- Each seat with the customer's country in force at 00:00 of the departure day.
WITH seats AS (
    SELECT DISTINCT trip_id, flight_number, seat_number, customer_id, departure_date,
           CAST(departure_date AS TIMESTAMP) AS t
    FROM flight_bookings WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL),
feed AS (SELECT DISTINCT customer_id, changed_at, customer_country FROM customer_updates)
SELECT s.trip_id, s.flight_number, s.seat_number, s.customer_id, s.departure_date,
       CASE WHEN f.changed_at IS NOT NULL THEN f.customer_country ELSE c.customer_country END
           AS customer_country
FROM seats s
ASOF LEFT JOIN feed f ON s.customer_id = f.customer_id AND f.changed_at <= s.t
LEFT JOIN customers c ON s.customer_id = c.customer_id
