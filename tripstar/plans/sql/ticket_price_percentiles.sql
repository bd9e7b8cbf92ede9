-- Nearest-rank median and 90th percentile price per airline and year.
WITH flights AS (
    SELECT DISTINCT * FROM flight_bookings WHERE price IS NOT NULL AND departure_date IS NOT NULL),
ranked AS (
    SELECT airline_id, CAST(year(departure_date) AS INTEGER) AS year, price,
           row_number() OVER (PARTITION BY airline_id, year(departure_date) ORDER BY price) AS r,
           count(*) OVER (PARTITION BY airline_id, year(departure_date)) AS n
    FROM flights)
SELECT airline_id, year, max(n)::BIGINT AS priced_seats,
       min(price) FILTER (WHERE r >= 0.5 * n)::INTEGER AS median_price,
       min(price) FILTER (WHERE r >= 0.9 * n)::INTEGER AS p90_price
FROM ranked GROUP BY 1, 2
