-- The 66 mart checks over the warehouse built from the raw tables.
WITH dim_aircrafts AS (
SELECT md5(aircraft_id) AS sk_aircraft_id, aircraft_id AS nk_aircraft_id,
       aircraft_name, aircraft_iata, aircraft_icao,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM aircrafts)
),
dim_airlines AS (
SELECT md5(CAST(airline_id AS VARCHAR)) AS sk_airline_id, airline_id AS nk_airline_id,
       airline_name, country, airline_iata, airline_icao, alias,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM airlines)
),
dim_airports AS (
SELECT md5(CAST(airport_id AS VARCHAR)) AS sk_airport_id, airport_id AS nk_airport_id,
       airport_name, city, latitude, longitude,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM airports)
),
dim_customers AS (
SELECT md5(CAST(customer_id AS VARCHAR)) AS sk_customer_id, customer_id AS nk_customer_id,
       customer_first_name, customer_family_name, customer_gender, customer_country,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM customers)
),
dim_hotel AS (
SELECT md5(CAST(hotel_id AS VARCHAR)) AS sk_hotel_id, hotel_id AS nk_hotel_id,
       hotel_name, city, country, hotel_score,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM hotel)
),
dim_date AS (
SELECT date_id, date_actual FROM calendar_days
),
fact_flight_bookings AS (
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
),
fact_hotel_bookings AS (
WITH stays AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT md5(concat_ws('-',
           coalesce(CAST(s.trip_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(s.customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(s.hotel_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS sk_hotel_booking_id,
       s.trip_id,
       md5(CAST(c.customer_id AS VARCHAR)) AS sk_customer_id,
       md5(CAST(h.hotel_id AS VARCHAR)) AS sk_hotel_id,
       ci.date_actual AS checkin_date_id, co.date_actual AS checkout_date_id,
       s.price AS room_price,
       CAST(co.date_actual - ci.date_actual AS INTEGER) AS num_nights,
       CAST(s.price AS BIGINT) * CAST(co.date_actual - ci.date_actual AS BIGINT) AS total_price,
       s.breakfast_included,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM stays s
LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN hotel h ON s.hotel_id = h.hotel_id
LEFT JOIN calendar_days ci ON s.check_in_date = ci.date_actual
LEFT JOIN calendar_days co ON s.check_out_date = co.date_actual
),
fact_daily_flight_bookings AS (
WITH flights AS (SELECT DISTINCT * FROM flight_bookings)
SELECT cal.date_actual AS booking_date, md5(CAST(al.airline_id AS VARCHAR)) AS airline_id,
       count(*)::BIGINT AS total_bookings, sum(f.price)::BIGINT AS total_revenue,
       avg(f.price)::DOUBLE AS avg_ticket_price,
       count(DISTINCT f.customer_id)::BIGINT AS unique_customers,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM flights f
LEFT JOIN calendar_days cal ON f.departure_date = cal.date_actual
LEFT JOIN airlines al ON f.airline_id = al.airline_id
GROUP BY 1, 2
),
fact_daily_hotel_bookings AS (
WITH stays AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT ci.date_actual AS booking_date, h.hotel_id AS nk_hotel_id,
       count(*)::BIGINT AS total_bookings, avg(s.price)::DOUBLE AS avg_room_price,
       sum(CAST(s.price AS BIGINT) * CAST(co.date_actual - ci.date_actual AS BIGINT))::BIGINT AS total_revenue,
       count(DISTINCT s.customer_id)::BIGINT AS unique_customers,
       count(*) FILTER (WHERE s.breakfast_included)::BIGINT AS bookings_with_breakfast,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM stays s
LEFT JOIN calendar_days ci ON s.check_in_date = ci.date_actual
LEFT JOIN calendar_days co ON s.check_out_date = co.date_actual
LEFT JOIN hotel h ON s.hotel_id = h.hotel_id
GROUP BY 1, 2
),
checks AS (
SELECT 'dim_aircrafts' AS table_name, 'not_null' AS check_name, 'sk_aircraft_id' AS column_name, (SELECT count(*) FROM dim_aircrafts WHERE sk_aircraft_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_aircrafts' AS table_name, 'not_null' AS check_name, 'nk_aircraft_id' AS column_name, (SELECT count(*) FROM dim_aircrafts WHERE nk_aircraft_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_airlines' AS table_name, 'not_null' AS check_name, 'sk_airline_id' AS column_name, (SELECT count(*) FROM dim_airlines WHERE sk_airline_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_airlines' AS table_name, 'not_null' AS check_name, 'nk_airline_id' AS column_name, (SELECT count(*) FROM dim_airlines WHERE nk_airline_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_airports' AS table_name, 'not_null' AS check_name, 'sk_airport_id' AS column_name, (SELECT count(*) FROM dim_airports WHERE sk_airport_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_airports' AS table_name, 'not_null' AS check_name, 'nk_airport_id' AS column_name, (SELECT count(*) FROM dim_airports WHERE nk_airport_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null' AS check_name, 'sk_customer_id' AS column_name, (SELECT count(*) FROM dim_customers WHERE sk_customer_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_customers' AS table_name, 'not_null' AS check_name, 'nk_customer_id' AS column_name, (SELECT count(*) FROM dim_customers WHERE nk_customer_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_hotel' AS table_name, 'not_null' AS check_name, 'sk_hotel_id' AS column_name, (SELECT count(*) FROM dim_hotel WHERE sk_hotel_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_hotel' AS table_name, 'not_null' AS check_name, 'nk_hotel_id' AS column_name, (SELECT count(*) FROM dim_hotel WHERE nk_hotel_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS check_name, 'date_id' AS column_name, (SELECT count(*) FROM dim_date WHERE date_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'sk_flight_booking_id' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE sk_flight_booking_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'trip_id' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE trip_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'flight_number' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE flight_number IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'seat_number' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE seat_number IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'sk_customer_id' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE sk_customer_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'sk_airline_id' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE sk_airline_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'sk_aircraft_id' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE sk_aircraft_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'departure_airport' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE departure_airport IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'arrival_airport' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE arrival_airport IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_flight_bookings' AS table_name, 'not_null' AS check_name, 'departure_date' AS column_name, (SELECT count(*) FROM fact_flight_bookings WHERE departure_date IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'sk_hotel_booking_id' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE sk_hotel_booking_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'trip_id' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE trip_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'sk_customer_id' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE sk_customer_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'sk_hotel_id' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE sk_hotel_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'checkin_date_id' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE checkin_date_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'checkout_date_id' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE checkout_date_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'room_price' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE room_price IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'num_nights' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE num_nights IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'total_price' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE total_price IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_hotel_bookings' AS table_name, 'not_null' AS check_name, 'breakfast_included' AS column_name, (SELECT count(*) FROM fact_hotel_bookings WHERE breakfast_included IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_flight_bookings' AS table_name, 'not_null' AS check_name, 'booking_date' AS column_name, (SELECT count(*) FROM fact_daily_flight_bookings WHERE booking_date IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_flight_bookings' AS table_name, 'not_null' AS check_name, 'airline_id' AS column_name, (SELECT count(*) FROM fact_daily_flight_bookings WHERE airline_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_flight_bookings' AS table_name, 'not_null' AS check_name, 'total_bookings' AS column_name, (SELECT count(*) FROM fact_daily_flight_bookings WHERE total_bookings IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_flight_bookings' AS table_name, 'not_null' AS check_name, 'total_revenue' AS column_name, (SELECT count(*) FROM fact_daily_flight_bookings WHERE total_revenue IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_flight_bookings' AS table_name, 'not_null' AS check_name, 'avg_ticket_price' AS column_name, (SELECT count(*) FROM fact_daily_flight_bookings WHERE avg_ticket_price IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_flight_bookings' AS table_name, 'not_null' AS check_name, 'unique_customers' AS column_name, (SELECT count(*) FROM fact_daily_flight_bookings WHERE unique_customers IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'booking_date' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE booking_date IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'nk_hotel_id' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE nk_hotel_id IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'total_bookings' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE total_bookings IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'avg_room_price' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE avg_room_price IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'total_revenue' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE total_revenue IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'unique_customers' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE unique_customers IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'fact_daily_hotel_bookings' AS table_name, 'not_null' AS check_name, 'bookings_with_breakfast' AS column_name, (SELECT count(*) FROM fact_daily_hotel_bookings WHERE bookings_with_breakfast IS NULL)::BIGINT AS failures
UNION ALL
SELECT 'dim_aircrafts', 'primary_key', 'sk_aircraft_id', (SELECT count(*) FROM dim_aircrafts x WHERE sk_aircraft_id IS NULL OR (SELECT count(*) FROM dim_aircrafts y WHERE y.sk_aircraft_id = x.sk_aircraft_id) > 1)::BIGINT
UNION ALL
SELECT 'dim_airlines', 'primary_key', 'sk_airline_id', (SELECT count(*) FROM dim_airlines x WHERE sk_airline_id IS NULL OR (SELECT count(*) FROM dim_airlines y WHERE y.sk_airline_id = x.sk_airline_id) > 1)::BIGINT
UNION ALL
SELECT 'dim_airports', 'primary_key', 'sk_airport_id', (SELECT count(*) FROM dim_airports x WHERE sk_airport_id IS NULL OR (SELECT count(*) FROM dim_airports y WHERE y.sk_airport_id = x.sk_airport_id) > 1)::BIGINT
UNION ALL
SELECT 'dim_customers', 'primary_key', 'sk_customer_id', (SELECT count(*) FROM dim_customers x WHERE sk_customer_id IS NULL OR (SELECT count(*) FROM dim_customers y WHERE y.sk_customer_id = x.sk_customer_id) > 1)::BIGINT
UNION ALL
SELECT 'dim_hotel', 'primary_key', 'sk_hotel_id', (SELECT count(*) FROM dim_hotel x WHERE sk_hotel_id IS NULL OR (SELECT count(*) FROM dim_hotel y WHERE y.sk_hotel_id = x.sk_hotel_id) > 1)::BIGINT
UNION ALL
SELECT 'dim_date', 'primary_key', 'date_id', (SELECT count(*) FROM dim_date x WHERE date_id IS NULL OR (SELECT count(*) FROM dim_date y WHERE y.date_id = x.date_id) > 1)::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'primary_key', 'sk_flight_booking_id', (SELECT count(*) FROM fact_flight_bookings x WHERE sk_flight_booking_id IS NULL OR (SELECT count(*) FROM fact_flight_bookings y WHERE y.sk_flight_booking_id = x.sk_flight_booking_id) > 1)::BIGINT
UNION ALL
SELECT 'fact_hotel_bookings', 'primary_key', 'sk_hotel_booking_id', (SELECT count(*) FROM fact_hotel_bookings x WHERE sk_hotel_booking_id IS NULL OR (SELECT count(*) FROM fact_hotel_bookings y WHERE y.sk_hotel_booking_id = x.sk_hotel_booking_id) > 1)::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'relationships', 'sk_customer_id', (SELECT count(*) FROM fact_flight_bookings WHERE sk_customer_id IS NOT NULL AND sk_customer_id NOT IN (SELECT sk_customer_id FROM dim_customers WHERE sk_customer_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'relationships', 'sk_airline_id', (SELECT count(*) FROM fact_flight_bookings WHERE sk_airline_id IS NOT NULL AND sk_airline_id NOT IN (SELECT sk_airline_id FROM dim_airlines WHERE sk_airline_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'relationships', 'sk_aircraft_id', (SELECT count(*) FROM fact_flight_bookings WHERE sk_aircraft_id IS NOT NULL AND sk_aircraft_id NOT IN (SELECT sk_aircraft_id FROM dim_aircrafts WHERE sk_aircraft_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'relationships', 'departure_airport', (SELECT count(*) FROM fact_flight_bookings WHERE departure_airport IS NOT NULL AND departure_airport NOT IN (SELECT airport_name FROM dim_airports WHERE airport_name IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'relationships', 'arrival_airport', (SELECT count(*) FROM fact_flight_bookings WHERE arrival_airport IS NOT NULL AND arrival_airport NOT IN (SELECT airport_name FROM dim_airports WHERE airport_name IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_flight_bookings', 'relationships', 'departure_date', (SELECT count(*) FROM fact_flight_bookings WHERE departure_date IS NOT NULL AND departure_date NOT IN (SELECT date_actual FROM dim_date WHERE date_actual IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_hotel_bookings', 'relationships', 'sk_customer_id', (SELECT count(*) FROM fact_hotel_bookings WHERE sk_customer_id IS NOT NULL AND sk_customer_id NOT IN (SELECT sk_customer_id FROM dim_customers WHERE sk_customer_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_hotel_bookings', 'relationships', 'sk_hotel_id', (SELECT count(*) FROM fact_hotel_bookings WHERE sk_hotel_id IS NOT NULL AND sk_hotel_id NOT IN (SELECT sk_hotel_id FROM dim_hotel WHERE sk_hotel_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_hotel_bookings', 'relationships', 'checkin_date_id', (SELECT count(*) FROM fact_hotel_bookings WHERE checkin_date_id IS NOT NULL AND checkin_date_id NOT IN (SELECT date_actual FROM dim_date WHERE date_actual IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_hotel_bookings', 'relationships', 'checkout_date_id', (SELECT count(*) FROM fact_hotel_bookings WHERE checkout_date_id IS NOT NULL AND checkout_date_id NOT IN (SELECT date_actual FROM dim_date WHERE date_actual IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_daily_flight_bookings', 'relationships', 'booking_date', (SELECT count(*) FROM fact_daily_flight_bookings WHERE booking_date IS NOT NULL AND booking_date NOT IN (SELECT date_actual FROM dim_date WHERE date_actual IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_daily_flight_bookings', 'relationships', 'airline_id', (SELECT count(*) FROM fact_daily_flight_bookings WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT sk_airline_id FROM dim_airlines WHERE sk_airline_id IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_daily_hotel_bookings', 'relationships', 'booking_date', (SELECT count(*) FROM fact_daily_hotel_bookings WHERE booking_date IS NOT NULL AND booking_date NOT IN (SELECT date_actual FROM dim_date WHERE date_actual IS NOT NULL))::BIGINT
UNION ALL
SELECT 'fact_daily_hotel_bookings', 'relationships', 'nk_hotel_id', (SELECT count(*) FROM fact_daily_hotel_bookings WHERE nk_hotel_id IS NOT NULL AND nk_hotel_id NOT IN (SELECT nk_hotel_id FROM dim_hotel WHERE nk_hotel_id IS NOT NULL))::BIGINT
)
SELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM checks
