-- Versions placed by change time: the base row at 2024-01-01, then each
-- distinct feed row whose tracked columns differ from the row before it.
WITH rows AS (
    SELECT customer_id, customer_first_name, customer_family_name, customer_gender, customer_country,
           TIMESTAMP '2024-01-01 00:00:00' AS since, 0 AS ord
    FROM customers
    UNION ALL
    SELECT DISTINCT customer_id, customer_first_name, customer_family_name, customer_gender,
           customer_country, changed_at, 1
    FROM customer_updates),
marked AS (
    SELECT *, row_number() OVER w AS n,
           (lag(customer_first_name) OVER w IS DISTINCT FROM customer_first_name
            OR lag(customer_family_name) OVER w IS DISTINCT FROM customer_family_name
            OR lag(customer_gender) OVER w IS DISTINCT FROM customer_gender
            OR lag(customer_country) OVER w IS DISTINCT FROM customer_country) AS changed
    FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY since, ord)),
versions AS (SELECT * FROM marked WHERE n = 1 OR changed)
SELECT customer_id, customer_first_name, customer_family_name, customer_gender, customer_country,
       since AS valid_from, lead(since) OVER (PARTITION BY customer_id ORDER BY since, ord) AS valid_to,
       lead(since) OVER (PARTITION BY customer_id ORDER BY since, ord) IS NULL AS is_current
FROM versions
