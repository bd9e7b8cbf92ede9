-- Customers ranked by distinct seats; rank 20 and better, ties kept.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, count(*)::BIGINT AS seats FROM flights GROUP BY 1)
SELECT customer_id, seats, seats::DOUBLE / (SELECT count(*) FROM flights) AS share,
       CAST(1 + (SELECT count(*) FROM c o WHERE o.seats > c.seats) AS INTEGER) AS customer_rank
FROM c
WHERE 1 + (SELECT count(*) FROM c o WHERE o.seats > c.seats) <= 20
