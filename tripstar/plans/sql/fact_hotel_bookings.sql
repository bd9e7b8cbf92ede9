-- Per-stay fact with calendar-matched dates, nights and a 64-bit total.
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
