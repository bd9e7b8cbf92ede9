-- Distinct booking rows per date column and month whose date the calendar lacks.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings),
stays AS (SELECT DISTINCT * FROM hotel_bookings),
dates AS (
    SELECT 'flight_bookings' AS table_name, 'departure_date' AS column_name, departure_date AS d FROM flights
    UNION ALL SELECT 'hotel_bookings', 'check_in_date', check_in_date FROM stays
    UNION ALL SELECT 'hotel_bookings', 'check_out_date', check_out_date FROM stays)
SELECT table_name, column_name, date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS rows
FROM dates
WHERE d IS NOT NULL AND d NOT IN (SELECT date_actual FROM calendar_days)
GROUP BY 1, 2, 3
