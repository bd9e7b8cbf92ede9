-- Per-seat fact: every distinct booking row, references resolved by left joins.
WITH flights AS (SELECT DISTINCT * FROM flight_bookings)
SELECT md5(concat_ws('-',
           coalesce(CAST(f.trip_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(f.flight_number, '_dbt_utils_surrogate_key_null_'),
           coalesce(f.seat_number, '_dbt_utils_surrogate_key_null_'))) AS sk_flight_booking_id,
       f.trip_id, f.flight_number, f.seat_number,
       md5(CAST(c.customer_id AS VARCHAR)) AS sk_customer_id,
       md5(CAST(al.airline_id AS VARCHAR)) AS sk_airline_id,
       md5(ac.aircraft_id) AS sk_aircraft_id,
       src.airport_name AS departure_airport, dst.airport_name AS arrival_airport,
       cal.date_actual AS departure_date, f.departure_time, f.flight_duration, f.travel_class,
       f.price AS ticket_price,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM flights f
LEFT JOIN customers c ON f.customer_id = c.customer_id
LEFT JOIN airlines al ON f.airline_id = al.airline_id
LEFT JOIN aircrafts ac ON f.aircraft_id = ac.aircraft_id
LEFT JOIN airports src ON f.airport_src = src.airport_id
LEFT JOIN airports dst ON f.airport_dst = dst.airport_id
LEFT JOIN calendar_days cal ON f.departure_date = cal.date_actual
