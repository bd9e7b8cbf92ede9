-- Distinct flight seats and hotel stays per calendar-matched day with their
-- revenue (ticket prices; nightly price times calendar-matched nights).
WITH flights AS (SELECT DISTINCT * FROM flight_bookings),
stays AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT cal.date_actual AS booking_date, 'flight' AS kind, count(*)::BIGINT AS bookings,
       sum(f.price)::BIGINT AS revenue
FROM flights f LEFT JOIN calendar_days cal ON f.departure_date = cal.date_actual
GROUP BY 1
UNION ALL
SELECT ci.date_actual, 'hotel', count(*)::BIGINT,
       sum(CAST(s.price AS BIGINT) * CAST(co.date_actual - ci.date_actual AS BIGINT))::BIGINT
FROM stays s
LEFT JOIN calendar_days ci ON s.check_in_date = ci.date_actual
LEFT JOIN calendar_days co ON s.check_out_date = co.date_actual
GROUP BY 1
