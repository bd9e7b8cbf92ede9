-- Hotel and airport names held by two or more ids.
SELECT 'hotel' AS table_name, hotel_name AS name, count(DISTINCT hotel_id)::BIGINT AS ids
FROM hotel WHERE hotel_name IS NOT NULL GROUP BY hotel_name HAVING count(DISTINCT hotel_id) >= 2
UNION ALL
SELECT 'airports', airport_name, count(DISTINCT airport_id)::BIGINT
FROM airports WHERE airport_name IS NOT NULL GROUP BY airport_name HAVING count(DISTINCT airport_id) >= 2
