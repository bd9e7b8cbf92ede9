-- Mean ticket price over all distinct seats of each calendar-matched day.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings)
SELECT cal.date_actual AS departure_date, count(f.price)::BIGINT AS priced_seats,
       avg(f.price)::DOUBLE AS avg_ticket_price
FROM flights f LEFT JOIN calendar_days cal ON f.departure_date = cal.date_actual
GROUP BY 1
