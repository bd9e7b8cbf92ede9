-- Hotel dimension without the address.
SELECT md5(CAST(hotel_id AS VARCHAR)) AS sk_hotel_id, hotel_id AS nk_hotel_id,
       hotel_name, city, country, hotel_score,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM hotel)
