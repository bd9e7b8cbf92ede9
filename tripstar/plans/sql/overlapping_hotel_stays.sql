-- Pairs of a customer's different stays sharing a night, and shared nights.
WITH stays AS (
    SELECT DISTINCT * FROM hotel_bookings
    WHERE customer_id IS NOT NULL AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
      AND check_out_date > check_in_date)
SELECT a.customer_id, count(*)::BIGINT AS overlapping_pairs,
       sum(least(a.check_out_date, b.check_out_date) - greatest(a.check_in_date, b.check_in_date))::BIGINT
           AS overlap_nights
FROM stays a JOIN stays b
  ON a.customer_id = b.customer_id AND a.trip_id < b.trip_id
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
GROUP BY a.customer_id
