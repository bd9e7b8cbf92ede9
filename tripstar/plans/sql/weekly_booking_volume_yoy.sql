-- Seats per ISO week against the same ISO week of the previous ISO year.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE departure_date IS NOT NULL),
w AS (SELECT CAST(isoyear(departure_date) AS INTEGER) AS iso_year,
             CAST(weekofyear(departure_date) AS INTEGER) AS iso_week, count(*)::BIGINT AS seats
      FROM flights GROUP BY 1, 2)
SELECT w.iso_year, w.iso_week, w.seats, p.seats AS prior_year_seats,
       w.seats::DOUBLE / p.seats - 1 AS change
FROM w LEFT JOIN w p ON p.iso_year = w.iso_year - 1 AND p.iso_week = w.iso_week
