-- Seats, distinct trips and revenue per directed route and month.
WITH flights AS (
    SELECT DISTINCT * FROM flight_bookings
    WHERE departure_date IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL)
SELECT date_trunc('month', departure_date)::DATE AS month, airport_src, airport_dst,
       count(*)::BIGINT AS seats, count(DISTINCT trip_id)::BIGINT AS trips,
       sum(price)::BIGINT AS revenue
FROM flights GROUP BY 1, 2, 3
