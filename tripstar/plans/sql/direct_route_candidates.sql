WITH rows AS (SELECT DISTINCT * FROM flight_bookings),
legs AS (SELECT DISTINCT trip_id, flight_number, airport_src, airport_dst FROM rows
         WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL),
usable AS (
    SELECT trip_id FROM legs GROUP BY 1 HAVING count(*) >= 2
    EXCEPT
    SELECT r.trip_id FROM rows r LEFT JOIN legs l USING (trip_id, flight_number)
    WHERE l.trip_id IS NULL),
balance AS (
    SELECT trip_id, airport, sum(d) AS d
    FROM (SELECT trip_id, airport_src AS airport, 1 AS d FROM legs
          UNION ALL SELECT trip_id, airport_dst, -1 FROM legs)
    GROUP BY 1, 2 HAVING sum(d) <> 0),
ends AS (
    SELECT trip_id, max(airport) FILTER (d > 0) AS origin, max(airport) FILTER (d < 0) AS destination
    FROM balance JOIN usable USING (trip_id) GROUP BY 1
    HAVING count(*) = 2 AND max(d) = 1 AND min(d) = -1)
SELECT origin, destination, count(DISTINCT trip_id) AS trips, sum(price)::BIGINT AS revenue
FROM ends JOIN rows USING (trip_id)
WHERE (origin, destination) NOT IN (SELECT (airport_src, airport_dst) FROM legs)
GROUP BY 1, 2
