-- Flight trips per month of first departure and those with a hotel booking.
WITH trips AS (
    SELECT trip_id, min(departure_date) AS first_departure
    FROM flight_bookings WHERE departure_date IS NOT NULL GROUP BY trip_id)
SELECT date_trunc('month', first_departure)::DATE AS month, count(*)::BIGINT AS flight_trips,
       count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM hotel_bookings))::BIGINT AS trips_with_hotel,
       (count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM hotel_bookings)))::DOUBLE / count(*) AS hotel_share
FROM trips GROUP BY 1
