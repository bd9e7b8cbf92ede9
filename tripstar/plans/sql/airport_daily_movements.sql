-- Departing and arriving seats per airport and departure day.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE departure_date IS NOT NULL),
dep AS (SELECT airport_src AS airport_id, departure_date AS day, count(*) AS n
        FROM flights WHERE airport_src IS NOT NULL GROUP BY 1, 2),
arr AS (SELECT airport_dst AS airport_id, departure_date AS day, count(*) AS n
        FROM flights WHERE airport_dst IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(dep.airport_id, arr.airport_id) AS airport_id, coalesce(dep.day, arr.day) AS day,
       coalesce(dep.n, 0)::BIGINT AS departing_seats, coalesce(arr.n, 0)::BIGINT AS arriving_seats
FROM dep FULL OUTER JOIN arr ON dep.airport_id = arr.airport_id AND dep.day = arr.day
