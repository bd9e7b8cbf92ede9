-- Hotel versions placed by change time over name, city, country and score.
WITH rows AS (
    SELECT hotel_id, hotel_name, city, country, hotel_score,
           TIMESTAMP '2024-01-01 00:00:00' AS since, 0 AS ord
    FROM hotel
    UNION ALL
    SELECT DISTINCT hotel_id, hotel_name, city, country, hotel_score, changed_at, 1
    FROM hotel_updates),
marked AS (
    SELECT *, row_number() OVER w AS n,
           (lag(hotel_name) OVER w IS DISTINCT FROM hotel_name
            OR lag(city) OVER w IS DISTINCT FROM city
            OR lag(country) OVER w IS DISTINCT FROM country
            OR lag(hotel_score) OVER w IS DISTINCT FROM hotel_score) AS changed
    FROM rows WINDOW w AS (PARTITION BY hotel_id ORDER BY since, ord)),
versions AS (SELECT * FROM marked WHERE n = 1 OR changed)
SELECT hotel_id, hotel_name, city, country, hotel_score,
       since AS valid_from, lead(since) OVER (PARTITION BY hotel_id ORDER BY since, ord) AS valid_to,
       lead(since) OVER (PARTITION BY hotel_id ORDER BY since, ord) IS NULL AS is_current
FROM versions
