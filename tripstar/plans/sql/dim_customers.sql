-- Customer dimension without birth date and phone number.
SELECT md5(CAST(customer_id AS VARCHAR)) AS sk_customer_id, customer_id AS nk_customer_id,
       customer_first_name, customer_family_name, customer_gender, customer_country,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM customers)
