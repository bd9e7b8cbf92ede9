-- Seats and revenue per departure month and raw airline id with their shares of the month.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE departure_date IS NOT NULL),
m AS (SELECT date_trunc('month', departure_date)::DATE AS month, airline_id,
             count(*)::BIGINT AS seats, sum(price)::BIGINT AS revenue
      FROM flights GROUP BY 1, 2)
SELECT month, airline_id, seats, revenue,
       seats::DOUBLE / sum(seats) OVER (PARTITION BY month) AS seat_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY month) END AS revenue_share
FROM m
