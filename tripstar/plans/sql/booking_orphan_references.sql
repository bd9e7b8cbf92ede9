-- Orphan rows, orphan values and NULL rows per booking reference column.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings),
stays AS (SELECT DISTINCT * FROM hotel_bookings),
refs AS (
    SELECT 'flight_bookings' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS v,
           customer_id NOT IN (SELECT customer_id FROM customers) AS orphan FROM flights
    UNION ALL SELECT 'flight_bookings', 'airline_id', CAST(airline_id AS VARCHAR),
           airline_id NOT IN (SELECT airline_id FROM airlines) FROM flights
    UNION ALL SELECT 'flight_bookings', 'aircraft_id', aircraft_id,
           aircraft_id NOT IN (SELECT aircraft_id FROM aircrafts) FROM flights
    UNION ALL SELECT 'flight_bookings', 'airport_src', CAST(airport_src AS VARCHAR),
           airport_src NOT IN (SELECT airport_id FROM airports) FROM flights
    UNION ALL SELECT 'flight_bookings', 'airport_dst', CAST(airport_dst AS VARCHAR),
           airport_dst NOT IN (SELECT airport_id FROM airports) FROM flights
    UNION ALL SELECT 'hotel_bookings', 'customer_id', CAST(customer_id AS VARCHAR),
           customer_id NOT IN (SELECT customer_id FROM customers) FROM stays
    UNION ALL SELECT 'hotel_bookings', 'hotel_id', CAST(hotel_id AS VARCHAR),
           hotel_id NOT IN (SELECT hotel_id FROM hotel) FROM stays)
SELECT table_name, column_name,
       count(*) FILTER (WHERE v IS NOT NULL AND orphan)::BIGINT AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND orphan)::BIGINT AS orphan_values,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_rows
FROM refs GROUP BY 1, 2
