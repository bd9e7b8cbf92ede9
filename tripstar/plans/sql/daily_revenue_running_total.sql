-- Daily revenue per airline and its running total within the year.
WITH flights AS (
    SELECT DISTINCT * FROM flight_bookings
    WHERE departure_date IS NOT NULL AND airline_id IS NOT NULL),
daily AS (SELECT airline_id, departure_date AS day, coalesce(sum(price), 0)::BIGINT AS revenue
          FROM flights GROUP BY 1, 2)
SELECT airline_id, day, revenue,
       sum(revenue) OVER (PARTITION BY airline_id, year(day) ORDER BY day)::BIGINT AS year_to_date
FROM daily
