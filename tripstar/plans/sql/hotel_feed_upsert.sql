-- Hotels with every feed row merged by key; the newest change wins.
WITH feed AS (SELECT DISTINCT * FROM hotel_updates),
latest AS (SELECT * FROM feed f
           WHERE changed_at = (SELECT max(changed_at) FROM feed g WHERE g.hotel_id = f.hotel_id))
SELECT hotel_id, hotel_name, hotel_address, city, country, hotel_score, changed_at AS last_changed_at
FROM latest
UNION ALL
SELECT h.*, NULL FROM hotel h WHERE h.hotel_id NOT IN (SELECT hotel_id FROM latest)
