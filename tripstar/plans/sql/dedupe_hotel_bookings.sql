-- Each distinct hotel booking row once.
SELECT DISTINCT * FROM hotel_bookings
