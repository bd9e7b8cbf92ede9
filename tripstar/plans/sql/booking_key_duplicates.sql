-- Flight booking keys on two or more rows, with their distinct versions.
SELECT trip_id, flight_number, seat_number, count(*)::BIGINT AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_bookings d
                              WHERE d.trip_id = f.trip_id AND d.flight_number = f.flight_number
                                AND d.seat_number = f.seat_number))::BIGINT AS distinct_versions
FROM flight_bookings f
GROUP BY trip_id, flight_number, seat_number HAVING count(*) >= 2
