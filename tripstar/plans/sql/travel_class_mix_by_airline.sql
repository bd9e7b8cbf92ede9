-- Seat share of each cleaned travel class within airline and year.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE departure_date IS NOT NULL),
c AS (SELECT airline_id, CAST(year(departure_date) AS INTEGER) AS year,
             lower(trim(regexp_replace(travel_class, '\s+', ' ', 'g'))) AS travel_class,
             count(*)::BIGINT AS seats
      FROM flights GROUP BY 1, 2, 3)
SELECT airline_id, year, travel_class, seats,
       seats::DOUBLE / sum(seats) OVER (PARTITION BY airline_id, year) AS share
FROM c
