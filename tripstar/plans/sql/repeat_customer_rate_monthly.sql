-- Active customers per month and those who departed in an earlier month.
WITH cm AS (
    SELECT DISTINCT customer_id, date_trunc('month', departure_date)::DATE AS month
    FROM flight_bookings WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL)
SELECT a.month, count(*)::BIGINT AS active_customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cm e
                                      WHERE e.customer_id = a.customer_id AND e.month < a.month))::BIGINT
           AS returning_customers,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cm e
                                       WHERE e.customer_id = a.customer_id AND e.month < a.month)))::DOUBLE
           / count(*) AS returning_share
FROM cm a GROUP BY a.month
