-- Distinct flight seats and hotel stays per calendar-matched day.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings),
stays AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT cal.date_actual AS booking_date, 'flight' AS kind, count(*)::BIGINT AS bookings
FROM flights f LEFT JOIN calendar_days cal ON f.departure_date = cal.date_actual
GROUP BY 1
UNION ALL
SELECT cal.date_actual, 'hotel', count(*)::BIGINT
FROM stays s LEFT JOIN calendar_days cal ON s.check_in_date = cal.date_actual
GROUP BY 1
