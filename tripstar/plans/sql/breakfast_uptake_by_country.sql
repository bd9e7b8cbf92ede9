-- Breakfast counts and uptake per hotel country and check-in year.
WITH stays AS (SELECT DISTINCT * FROM hotel_bookings WHERE check_in_date IS NOT NULL)
SELECT h.country, CAST(year(s.check_in_date) AS INTEGER) AS year, count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE s.breakfast_included)::BIGINT AS with_breakfast,
       count(*) FILTER (WHERE NOT s.breakfast_included)::BIGINT AS without_breakfast,
       count(*) FILTER (WHERE s.breakfast_included IS NULL)::BIGINT AS unknown_breakfast,
       CASE WHEN count(s.breakfast_included) > 0
            THEN (count(*) FILTER (WHERE s.breakfast_included))::DOUBLE / count(s.breakfast_included)
       END AS uptake
FROM stays s JOIN hotel h ON s.hotel_id = h.hotel_id
GROUP BY 1, 2
