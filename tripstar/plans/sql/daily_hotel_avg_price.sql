-- Average nightly price per calendar check-in day and hotel, labelled with
-- the hotel's name; unmatched hotels drop, NULL dates sort last.
WITH stays AS (SELECT DISTINCT * FROM hotel_bookings),
daily AS (
    SELECT cal.date_actual AS booking_date, h.hotel_id AS nk_hotel_id,
           avg(s.price)::DOUBLE AS avg_room_price
    FROM stays s
    LEFT JOIN calendar_days cal ON s.check_in_date = cal.date_actual
    LEFT JOIN hotel h ON s.hotel_id = h.hotel_id
    GROUP BY 1, 2
)
SELECT d.booking_date, h.hotel_name, d.avg_room_price
FROM daily d JOIN hotel h ON d.nk_hotel_id = h.hotel_id
ORDER BY d.booking_date NULLS LAST
