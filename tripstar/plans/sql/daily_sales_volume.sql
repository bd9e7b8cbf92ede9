WITH bought AS (SELECT DISTINCT trip_id, purchased_at::DATE AS purchase_date
                FROM trip_purchases WHERE purchased_at IS NOT NULL),
bookings AS (
    SELECT trip_id, 1 AS seat, 0 AS stay, price::BIGINT AS ticket, NULL::BIGINT AS room
    FROM (SELECT DISTINCT * FROM flight_bookings)
    UNION ALL
    SELECT trip_id, 0, 1, NULL, price::BIGINT * (check_out_date - check_in_date)
    FROM (SELECT DISTINCT * FROM hotel_bookings))
SELECT purchase_date, count(DISTINCT trip_id) AS trips, sum(seat)::BIGINT AS seats,
       sum(stay)::BIGINT AS stays, sum(ticket)::BIGINT AS ticket_revenue,
       sum(room)::BIGINT AS stay_revenue
FROM bookings LEFT JOIN bought USING (trip_id)
GROUP BY 1
