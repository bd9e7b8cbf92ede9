-- Routes whose count of strictly busier routes in the month is below ten.
WITH flights AS (
    SELECT DISTINCT * FROM flight_bookings
    WHERE departure_date IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL),
traffic AS (
    SELECT date_trunc('month', departure_date)::DATE AS month, airport_src, airport_dst,
           count(*)::BIGINT AS seats
    FROM flights GROUP BY 1, 2, 3)
SELECT t.month, t.airport_src, t.airport_dst, t.seats,
       (1 + (SELECT count(*) FROM traffic o WHERE o.month = t.month AND o.seats > t.seats))::INTEGER AS route_rank
FROM traffic t
WHERE (SELECT count(*) FROM traffic o WHERE o.month = t.month AND o.seats > t.seats) < 10
