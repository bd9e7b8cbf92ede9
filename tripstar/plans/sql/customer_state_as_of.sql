-- Each customer's newest update at or before 2025-01-01, else its base row.
WITH feed AS (SELECT DISTINCT * FROM customer_updates WHERE changed_at <= TIMESTAMP '2025-01-01 00:00:00'),
latest AS (SELECT * FROM feed f
           WHERE changed_at = (SELECT max(changed_at) FROM feed g WHERE g.customer_id = f.customer_id))
SELECT customer_id, customer_first_name, customer_family_name, customer_gender, customer_birth_date,
       customer_country, customer_phone_number, changed_at AS state_changed_at
FROM latest
UNION ALL
SELECT c.*, NULL FROM customers c WHERE c.customer_id NOT IN (SELECT customer_id FROM latest)
