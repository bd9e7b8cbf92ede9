-- Customers with every feed row merged by key; the newest change wins.
WITH feed AS (SELECT DISTINCT * FROM customer_updates),
latest AS (SELECT * FROM feed f
           WHERE changed_at = (SELECT max(changed_at) FROM feed g WHERE g.customer_id = f.customer_id))
SELECT customer_id, customer_first_name, customer_family_name, customer_gender, customer_birth_date,
       customer_country, customer_phone_number, changed_at AS last_changed_at
FROM latest
UNION ALL
SELECT c.*, NULL FROM customers c WHERE c.customer_id NOT IN (SELECT customer_id FROM latest)
