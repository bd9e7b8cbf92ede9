-- Rows and NULLs per column of the ten raw tables (all rows, repeats included).
SELECT 'airlines' AS table_name, 'airline_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airline_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airline_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM airlines
UNION ALL
SELECT 'airlines' AS table_name, 'airline_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airline_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airline_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM airlines
UNION ALL
SELECT 'airlines' AS table_name, 'country' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "country" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "country" IS NULL))::DOUBLE / count(*) AS null_share
FROM airlines
UNION ALL
SELECT 'airlines' AS table_name, 'airline_iata' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airline_iata" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airline_iata" IS NULL))::DOUBLE / count(*) AS null_share
FROM airlines
UNION ALL
SELECT 'airlines' AS table_name, 'airline_icao' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airline_icao" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airline_icao" IS NULL))::DOUBLE / count(*) AS null_share
FROM airlines
UNION ALL
SELECT 'airlines' AS table_name, 'alias' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "alias" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "alias" IS NULL))::DOUBLE / count(*) AS null_share
FROM airlines
UNION ALL
SELECT 'airports' AS table_name, 'airport_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airport_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airport_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'airport_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airport_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airport_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'city' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "city" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "city" IS NULL))::DOUBLE / count(*) AS null_share
FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'latitude' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "latitude" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "latitude" IS NULL))::DOUBLE / count(*) AS null_share
FROM airports
UNION ALL
SELECT 'airports' AS table_name, 'longitude' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "longitude" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "longitude" IS NULL))::DOUBLE / count(*) AS null_share
FROM airports
UNION ALL
SELECT 'aircrafts' AS table_name, 'aircraft_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "aircraft_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "aircraft_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM aircrafts
UNION ALL
SELECT 'aircrafts' AS table_name, 'aircraft_iata' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "aircraft_iata" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "aircraft_iata" IS NULL))::DOUBLE / count(*) AS null_share
FROM aircrafts
UNION ALL
SELECT 'aircrafts' AS table_name, 'aircraft_icao' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "aircraft_icao" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "aircraft_icao" IS NULL))::DOUBLE / count(*) AS null_share
FROM aircrafts
UNION ALL
SELECT 'aircrafts' AS table_name, 'aircraft_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "aircraft_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "aircraft_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM aircrafts
UNION ALL
SELECT 'calendar_days' AS table_name, 'date_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "date_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "date_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'date_actual' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "date_actual" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "date_actual" IS NULL))::DOUBLE / count(*) AS null_share
FROM calendar_days
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_first_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_first_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_first_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_family_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_family_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_family_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_gender' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_gender" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_gender" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_birth_date' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_birth_date" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_birth_date" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_country' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_country" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_country" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_phone_number' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_phone_number" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_phone_number" IS NULL))::DOUBLE / count(*) AS null_share
FROM customers
UNION ALL
SELECT 'hotel' AS table_name, 'hotel_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel
UNION ALL
SELECT 'hotel' AS table_name, 'hotel_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel
UNION ALL
SELECT 'hotel' AS table_name, 'hotel_address' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_address" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_address" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel
UNION ALL
SELECT 'hotel' AS table_name, 'city' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "city" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "city" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel
UNION ALL
SELECT 'hotel' AS table_name, 'country' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "country" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "country" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel
UNION ALL
SELECT 'hotel' AS table_name, 'hotel_score' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_score" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_score" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel
UNION ALL
SELECT 'flight_bookings' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "trip_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "trip_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'flight_number' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "flight_number" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "flight_number" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'airline_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airline_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airline_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'aircraft_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "aircraft_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "aircraft_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'airport_src' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airport_src" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airport_src" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'airport_dst' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "airport_dst" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "airport_dst" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'departure_time' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "departure_time" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "departure_time" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'departure_date' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "departure_date" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "departure_date" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'flight_duration' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "flight_duration" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "flight_duration" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'travel_class' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "travel_class" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "travel_class" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'seat_number' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "seat_number" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "seat_number" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'flight_bookings' AS table_name, 'price' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "price" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "price" IS NULL))::DOUBLE / count(*) AS null_share
FROM flight_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "trip_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "trip_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'hotel_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'check_in_date' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "check_in_date" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "check_in_date" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'check_out_date' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "check_out_date" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "check_out_date" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'price' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "price" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "price" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'breakfast_included' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "breakfast_included" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "breakfast_included" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_bookings
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_first_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_first_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_first_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_family_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_family_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_family_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_gender' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_gender" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_gender" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_birth_date' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_birth_date" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_birth_date" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_country' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_country" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_country" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'customer_phone_number' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "customer_phone_number" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "customer_phone_number" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'changed_at' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "changed_at" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "changed_at" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 'loaded_at' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "loaded_at" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "loaded_at" IS NULL))::DOUBLE / count(*) AS null_share
FROM customer_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'hotel_id' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_id" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_id" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'hotel_name' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_name" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_name" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'hotel_address' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_address" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_address" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'city' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "city" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "city" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'country' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "country" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "country" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'hotel_score' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "hotel_score" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "hotel_score" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'changed_at' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "changed_at" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "changed_at" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
UNION ALL
SELECT 'hotel_updates' AS table_name, 'loaded_at' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE "loaded_at" IS NULL)::BIGINT AS null_count,
       (count(*) FILTER (WHERE "loaded_at" IS NULL))::DOUBLE / count(*) AS null_share
FROM hotel_updates
