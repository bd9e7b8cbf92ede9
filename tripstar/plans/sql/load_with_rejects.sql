WITH f AS (SELECT DISTINCT * FROM flight_bookings), h AS (SELECT DISTINCT * FROM hotel_bookings),
flight_checks AS (
    SELECT 'flight_bookings' AS table_name, trip_id, flight_number, seat_number, c.*
    FROM f, LATERAL (VALUES
        ('foreign_key', 'customer_id', customer_id::VARCHAR,
         customer_id NOT IN (SELECT customer_id FROM customers)),
        ('foreign_key', 'airline_id', airline_id::VARCHAR,
         airline_id NOT IN (SELECT airline_id FROM airlines)),
        ('foreign_key', 'aircraft_id', aircraft_id,
         aircraft_id NOT IN (SELECT aircraft_id FROM aircrafts)),
        ('foreign_key', 'airport_src', airport_src::VARCHAR,
         airport_src NOT IN (SELECT airport_id FROM airports)),
        ('foreign_key', 'airport_dst', airport_dst::VARCHAR,
         airport_dst NOT IN (SELECT airport_id FROM airports)),
        ('max_length', 'flight_number', flight_number, length(flight_number) > 32),
        ('max_length', 'aircraft_id', aircraft_id, length(aircraft_id) > 32),
        ('max_length', 'flight_duration', flight_duration, length(flight_duration) > 32),
        ('max_length', 'travel_class', travel_class, length(travel_class) > 32),
        ('max_length', 'seat_number', seat_number, length(seat_number) > 32)
    ) c(check_name, column_name, value, broken)),
hotel_checks AS (
    SELECT 'hotel_bookings' AS table_name, trip_id, NULL::VARCHAR AS flight_number,
           NULL::VARCHAR AS seat_number, c.*
    FROM h, LATERAL (VALUES
        ('foreign_key', 'customer_id', customer_id::VARCHAR,
         customer_id NOT IN (SELECT customer_id FROM customers)),
        ('foreign_key', 'hotel_id', hotel_id::VARCHAR, hotel_id NOT IN (SELECT hotel_id FROM hotel))
    ) c(check_name, column_name, value, broken))
SELECT table_name, trip_id, flight_number, seat_number, check_name, column_name, value
FROM (SELECT * FROM flight_checks UNION ALL SELECT * FROM hotel_checks)
WHERE broken
