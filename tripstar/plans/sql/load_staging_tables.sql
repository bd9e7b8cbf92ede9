-- Landed and distinct rows per table; published only when all 28 staging
-- constraints hold.
WITH d_aircrafts AS (SELECT DISTINCT * FROM aircrafts),
d_airlines AS (SELECT DISTINCT * FROM airlines),
d_airports AS (SELECT DISTINCT * FROM airports),
d_customers AS (SELECT DISTINCT * FROM customers),
d_hotel AS (SELECT DISTINCT * FROM hotel),
d_flight_bookings AS (SELECT DISTINCT * FROM flight_bookings),
d_hotel_bookings AS (SELECT DISTINCT * FROM hotel_bookings),
checks AS (
SELECT 'aircrafts' AS table_name, 'primary_key' AS check_name, 'aircraft_id' AS column_name,
       (SELECT count(*) FROM d_aircrafts x WHERE aircraft_id IS NULL
            OR (SELECT count(*) FROM d_aircrafts y WHERE y.aircraft_id = x.aircraft_id) > 1)::BIGINT AS violations
UNION ALL
SELECT 'airlines' AS table_name, 'primary_key' AS check_name, 'airline_id' AS column_name,
       (SELECT count(*) FROM d_airlines x WHERE airline_id IS NULL
            OR (SELECT count(*) FROM d_airlines y WHERE y.airline_id = x.airline_id) > 1)::BIGINT AS violations
UNION ALL
SELECT 'airports' AS table_name, 'primary_key' AS check_name, 'airport_id' AS column_name,
       (SELECT count(*) FROM d_airports x WHERE airport_id IS NULL
            OR (SELECT count(*) FROM d_airports y WHERE y.airport_id = x.airport_id) > 1)::BIGINT AS violations
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS check_name, 'customer_id' AS column_name,
       (SELECT count(*) FROM d_customers x WHERE customer_id IS NULL
            OR (SELECT count(*) FROM d_customers y WHERE y.customer_id = x.customer_id) > 1)::BIGINT AS violations
UNION ALL
SELECT 'hotel' AS table_name, 'primary_key' AS check_name, 'hotel_id' AS column_name,
       (SELECT count(*) FROM d_hotel x WHERE hotel_id IS NULL
            OR (SELECT count(*) FROM d_hotel y WHERE y.hotel_id = x.hotel_id) > 1)::BIGINT AS violations
UNION ALL
SELECT 'flight_bookings' AS table_name, 'primary_key' AS check_name, 'trip_id,flight_number,seat_number' AS column_name,
       (SELECT count(*) FROM d_flight_bookings x WHERE trip_id IS NULL OR flight_number IS NULL OR seat_number IS NULL
            OR (SELECT count(*) FROM d_flight_bookings y WHERE y.trip_id = x.trip_id AND y.flight_number = x.flight_number AND y.seat_number = x.seat_number) > 1)::BIGINT AS violations
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'primary_key' AS check_name, 'trip_id' AS column_name,
       (SELECT count(*) FROM d_hotel_bookings x WHERE trip_id IS NULL
            OR (SELECT count(*) FROM d_hotel_bookings y WHERE y.trip_id = x.trip_id) > 1)::BIGINT AS violations
UNION ALL
SELECT 'flight_bookings', 'foreign_key', 'customer_id',
       (SELECT count(*) FROM d_flight_bookings x WHERE x.customer_id IS NOT NULL
            AND x.customer_id NOT IN (SELECT customer_id FROM d_customers WHERE customer_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'flight_bookings', 'foreign_key', 'airline_id',
       (SELECT count(*) FROM d_flight_bookings x WHERE x.airline_id IS NOT NULL
            AND x.airline_id NOT IN (SELECT airline_id FROM d_airlines WHERE airline_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'flight_bookings', 'foreign_key', 'aircraft_id',
       (SELECT count(*) FROM d_flight_bookings x WHERE x.aircraft_id IS NOT NULL
            AND x.aircraft_id NOT IN (SELECT aircraft_id FROM d_aircrafts WHERE aircraft_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'flight_bookings', 'foreign_key', 'airport_src',
       (SELECT count(*) FROM d_flight_bookings x WHERE x.airport_src IS NOT NULL
            AND x.airport_src NOT IN (SELECT airport_id FROM d_airports WHERE airport_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'flight_bookings', 'foreign_key', 'airport_dst',
       (SELECT count(*) FROM d_flight_bookings x WHERE x.airport_dst IS NOT NULL
            AND x.airport_dst NOT IN (SELECT airport_id FROM d_airports WHERE airport_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'hotel_bookings', 'foreign_key', 'customer_id',
       (SELECT count(*) FROM d_hotel_bookings x WHERE x.customer_id IS NOT NULL
            AND x.customer_id NOT IN (SELECT customer_id FROM d_customers WHERE customer_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'hotel_bookings', 'foreign_key', 'hotel_id',
       (SELECT count(*) FROM d_hotel_bookings x WHERE x.hotel_id IS NOT NULL
            AND x.hotel_id NOT IN (SELECT hotel_id FROM d_hotel WHERE hotel_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'aircrafts', 'not_null', 'aircraft_id', (SELECT count(*) FROM d_aircrafts WHERE aircraft_id IS NULL)::BIGINT
UNION ALL
SELECT 'airlines', 'not_null', 'airline_id', (SELECT count(*) FROM d_airlines WHERE airline_id IS NULL)::BIGINT
UNION ALL
SELECT 'airports', 'not_null', 'airport_id', (SELECT count(*) FROM d_airports WHERE airport_id IS NULL)::BIGINT
UNION ALL
SELECT 'customers', 'not_null', 'customer_id', (SELECT count(*) FROM d_customers WHERE customer_id IS NULL)::BIGINT
UNION ALL
SELECT 'hotel', 'not_null', 'hotel_id', (SELECT count(*) FROM d_hotel WHERE hotel_id IS NULL)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'not_null', 'trip_id', (SELECT count(*) FROM d_flight_bookings WHERE trip_id IS NULL)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'not_null', 'flight_number', (SELECT count(*) FROM d_flight_bookings WHERE flight_number IS NULL)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'not_null', 'seat_number', (SELECT count(*) FROM d_flight_bookings WHERE seat_number IS NULL)::BIGINT
UNION ALL
SELECT 'hotel_bookings', 'not_null', 'trip_id', (SELECT count(*) FROM d_hotel_bookings WHERE trip_id IS NULL)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'max_length', 'flight_number', (SELECT count(*) FROM d_flight_bookings WHERE length(flight_number) > 32)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'max_length', 'aircraft_id', (SELECT count(*) FROM d_flight_bookings WHERE length(aircraft_id) > 32)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'max_length', 'flight_duration', (SELECT count(*) FROM d_flight_bookings WHERE length(flight_duration) > 32)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'max_length', 'travel_class', (SELECT count(*) FROM d_flight_bookings WHERE length(travel_class) > 32)::BIGINT
UNION ALL
SELECT 'flight_bookings', 'max_length', 'seat_number', (SELECT count(*) FROM d_flight_bookings WHERE length(seat_number) > 32)::BIGINT
),
counts AS (
SELECT 'aircrafts' AS table_name, (SELECT count(*) FROM aircrafts)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM aircrafts))::BIGINT AS rows_loaded
UNION ALL
SELECT 'airlines', (SELECT count(*) FROM airlines)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT * FROM airlines))::BIGINT
UNION ALL
SELECT 'airports', (SELECT count(*) FROM airports)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT * FROM airports))::BIGINT
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))::BIGINT
UNION ALL
SELECT 'hotel', (SELECT count(*) FROM hotel)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel))::BIGINT
UNION ALL
SELECT 'flight_bookings', (SELECT count(*) FROM flight_bookings)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_bookings))::BIGINT
UNION ALL
SELECT 'hotel_bookings', (SELECT count(*) FROM hotel_bookings)::BIGINT, (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_bookings))::BIGINT
)
SELECT table_name, rows_read, rows_loaded, (SELECT bool_and(violations = 0) FROM checks) AS published FROM counts
