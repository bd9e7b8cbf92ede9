-- Stays and mean stay length per cleaned hotel city and check-in year.
WITH stays AS (SELECT DISTINCT * FROM hotel_bookings WHERE check_in_date IS NOT NULL)
SELECT lower(trim(regexp_replace(h.city, '\s+', ' ', 'g'))) AS city,
       CAST(year(s.check_in_date) AS INTEGER) AS year, count(*)::BIGINT AS stays,
       avg(CASE WHEN s.check_out_date > s.check_in_date
                THEN s.check_out_date - s.check_in_date END)::DOUBLE AS avg_nights
FROM stays s JOIN hotel h ON s.hotel_id = h.hotel_id
GROUP BY 1, 2
