-- Seats more than three population deviations from their route-class mean.
WITH flights AS (
    SELECT DISTINCT * FROM flight_bookings
    WHERE price IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL
      AND travel_class IS NOT NULL),
rows AS (SELECT *, lower(trim(regexp_replace(travel_class, '\s+', ' ', 'g'))) AS cls FROM flights),
stats AS (SELECT airport_src, airport_dst, cls, count(*) AS n, avg(price) AS m,
                 stddev_pop(price) AS sd
          FROM rows GROUP BY 1, 2, 3)
SELECT r.trip_id, r.flight_number, r.seat_number, r.price, s.m::DOUBLE AS group_mean,
       ((r.price - s.m) / s.sd)::DOUBLE AS z
FROM rows r JOIN stats s USING (airport_src, airport_dst, cls)
WHERE s.n >= 30 AND s.sd > 0 AND abs(r.price - s.m) > 3 * s.sd
