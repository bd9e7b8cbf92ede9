-- Normalized countries with two or more raw spellings.
SELECT lower(trim(regexp_replace(customer_country, '\s+', ' ', 'g'))) AS normalized_country,
       count(DISTINCT customer_country)::BIGINT AS spellings,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM customers WHERE customer_country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_country) >= 2
