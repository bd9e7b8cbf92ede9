WITH sold AS (
    SELECT date_trunc('month', f.departure_date)::DATE AS departure_month,
           (f.departure_date - p.purchased_at::DATE)::INT AS days_before,
           count(*) AS seats_sold, avg(f.price) AS avg_ticket_price
    FROM (SELECT DISTINCT * FROM flight_bookings) f
    JOIN (SELECT DISTINCT * FROM trip_purchases) p USING (trip_id)
    WHERE f.departure_date IS NOT NULL AND p.purchased_at IS NOT NULL
    GROUP BY 1, 2)
SELECT a.*, (SELECT sum(seats_sold) FROM sold b WHERE b.departure_month = a.departure_month
                AND b.days_before >= a.days_before)::BIGINT AS seats_on_books,
       (SELECT sum(seats_sold) FROM sold b WHERE b.departure_month = a.departure_month
           AND b.days_before >= a.days_before)
       / (SELECT sum(seats_sold) FROM sold b WHERE b.departure_month = a.departure_month)::DOUBLE
       AS share_on_books
FROM sold a
