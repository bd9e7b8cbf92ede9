-- Lifetime flights and stays per customer id found in either booking table.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings WHERE customer_id IS NOT NULL),
stays AS (SELECT DISTINCT * FROM hotel_bookings WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, count(*) AS seats, count(DISTINCT trip_id) AS trips,
             coalesce(sum(price), 0) AS spend, min(departure_date) AS first_d,
             max(departure_date) AS last_d
      FROM flights GROUP BY 1),
s AS (SELECT customer_id, count(*) AS stays,
             coalesce(sum(check_out_date - check_in_date), 0) AS nights,
             coalesce(sum(CAST(price AS BIGINT) * (check_out_date - check_in_date)), 0) AS spend,
             min(check_in_date) AS first_d, max(check_in_date) AS last_d
      FROM stays GROUP BY 1)
SELECT coalesce(f.customer_id, s.customer_id) AS customer_id,
       coalesce(f.seats, 0)::BIGINT AS flight_seats, coalesce(f.trips, 0)::BIGINT AS flight_trips,
       coalesce(f.spend, 0)::BIGINT AS flight_spend, coalesce(s.stays, 0)::BIGINT AS hotel_stays,
       coalesce(s.nights, 0)::BIGINT AS hotel_nights, coalesce(s.spend, 0)::BIGINT AS hotel_spend,
       least(f.first_d, s.first_d) AS first_travel_date,
       greatest(f.last_d, s.last_d) AS last_travel_date
FROM f FULL OUTER JOIN s ON f.customer_id = s.customer_id
