-- Rows extracted per source table, repeats included.
SELECT 'aircrafts' AS table_name, count(*)::BIGINT AS rows_extracted FROM aircrafts
UNION ALL
SELECT 'airlines', count(*)::BIGINT FROM airlines
UNION ALL
SELECT 'airports', count(*)::BIGINT FROM airports
UNION ALL
SELECT 'customers', count(*)::BIGINT FROM customers
UNION ALL
SELECT 'hotel', count(*)::BIGINT FROM hotel
UNION ALL
SELECT 'flight_bookings', count(*)::BIGINT FROM flight_bookings
UNION ALL
SELECT 'hotel_bookings', count(*)::BIGINT FROM hotel_bookings
