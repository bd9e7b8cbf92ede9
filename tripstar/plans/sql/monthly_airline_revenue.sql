-- Seats and revenue per departure month and raw airline id, with month
-- subtotals (level 1) and a grand total (level 2).
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE departure_date IS NOT NULL),
base AS (SELECT date_trunc('month', departure_date)::DATE AS month, airline_id, price FROM flights)
SELECT 0 AS grouping_level, month, airline_id, count(*)::BIGINT AS seats,
       count(price)::BIGINT AS priced_seats, sum(price)::BIGINT AS revenue
FROM base GROUP BY month, airline_id
UNION ALL
SELECT 1, month, NULL, count(*)::BIGINT, count(price)::BIGINT, sum(price)::BIGINT
FROM base GROUP BY month
UNION ALL
SELECT 2, NULL, NULL, count(*)::BIGINT, count(price)::BIGINT, sum(price)::BIGINT FROM base
