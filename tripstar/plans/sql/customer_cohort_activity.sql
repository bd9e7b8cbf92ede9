-- Customers by month of first departure, with their activity in each later month.
WITH flights AS (
    SELECT DISTINCT * FROM flight_bookings
    WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL),
cm AS (SELECT customer_id, date_trunc('month', departure_date)::DATE AS month,
              count(*) AS seats, sum(price) AS spend
       FROM flights GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY 1)
SELECT f.cohort_month, cm.month, count(*)::BIGINT AS active_customers,
       sum(cm.seats)::BIGINT AS seats, sum(cm.spend)::BIGINT AS spend,
       CAST(date_diff('month', f.cohort_month, cm.month) AS INTEGER) AS months_since_first
FROM cm JOIN firsts f USING (customer_id)
GROUP BY 1, 2
