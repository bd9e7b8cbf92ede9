-- Stays, mean nightly price, stay revenue, customers and breakfasts per
-- calendar check-in day and matched hotel.
WITH stays AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT ci.date_actual AS booking_date, h.hotel_id AS nk_hotel_id,
       count(*)::BIGINT AS total_bookings, avg(s.price)::DOUBLE AS avg_room_price,
       sum(CAST(s.price AS BIGINT) * CAST(co.date_actual - ci.date_actual AS BIGINT))::BIGINT AS total_revenue,
       count(DISTINCT s.customer_id)::BIGINT AS unique_customers,
       count(*) FILTER (WHERE s.breakfast_included)::BIGINT AS bookings_with_breakfast,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM stays s
LEFT JOIN calendar_days ci ON s.check_in_date = ci.date_actual
LEFT JOIN calendar_days co ON s.check_out_date = co.date_actual
LEFT JOIN hotel h ON s.hotel_id = h.hotel_id
GROUP BY 1, 2
