-- Each distinct flight booking row once.
SELECT DISTINCT * FROM flight_bookings
