-- Seats, revenue, mean price and distinct customers per calendar day and
-- matched airline surrogate key.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings)
SELECT cal.date_actual AS booking_date, md5(CAST(al.airline_id AS VARCHAR)) AS airline_id,
       count(*)::BIGINT AS total_bookings, sum(f.price)::BIGINT AS total_revenue,
       avg(f.price)::DOUBLE AS avg_ticket_price,
       count(DISTINCT f.customer_id)::BIGINT AS unique_customers,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM flights f
LEFT JOIN calendar_days cal ON f.departure_date = cal.date_actual
LEFT JOIN airlines al ON f.airline_id = al.airline_id
GROUP BY 1, 2
