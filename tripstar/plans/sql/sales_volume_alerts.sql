WITH sold AS (
    SELECT purchased_at::DATE AS d, count(DISTINCT trip_id) AS n
    FROM trip_purchases WHERE purchased_at IS NOT NULL GROUP BY 1),
series AS (
    SELECT s.d::DATE AS purchase_date, coalesce(sold.n, 0)::BIGINT AS trips_sold
    FROM (SELECT unnest(generate_series((SELECT min(d) FROM sold), (SELECT max(d) FROM sold),
                                        INTERVAL 1 DAY)) AS d) s
    LEFT JOIN sold ON sold.d = s.d::DATE),
expected AS (
    SELECT a.purchase_date, a.trips_sold,
           CASE WHEN a.purchase_date - 56 >= (SELECT min(d) FROM sold)
                THEN (SELECT median(b.trips_sold) FROM series b
                      WHERE a.purchase_date - b.purchase_date IN (7, 14, 21, 28, 35, 42, 49, 56))
           END AS expected_trips
    FROM series a)
SELECT *, CASE WHEN trips_sold < 0.5 * expected_trips THEN 'low'
               WHEN trips_sold > 2 * expected_trips THEN 'high' END AS alert
FROM expected
