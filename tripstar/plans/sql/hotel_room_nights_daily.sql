-- Rooms and room revenue per hotel and occupied night.
WITH stays AS (
    SELECT DISTINCT * FROM hotel_bookings
    WHERE hotel_id IS NOT NULL AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
      AND check_out_date > check_in_date),
nights AS (
    SELECT s.hotel_id, CAST(g.night AS DATE) AS night, s.price
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in_date AS TIMESTAMP),
                                                CAST(s.check_out_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS night) g)
SELECT hotel_id, night, count(*)::BIGINT AS rooms, sum(price)::BIGINT AS room_revenue
FROM nights GROUP BY 1, 2
