-- Distinct feed rows loaded more than 24 hours after the change.
SELECT DISTINCT 'customer_updates' AS feed, customer_id AS entity_id, changed_at, loaded_at,
       epoch_us(loaded_at - changed_at) / 3600000000.0 AS delay_hours
FROM customer_updates WHERE loaded_at - changed_at > INTERVAL 24 HOUR
UNION ALL
SELECT DISTINCT 'hotel_updates', hotel_id, changed_at, loaded_at,
       epoch_us(loaded_at - changed_at) / 3600000000.0
FROM hotel_updates WHERE loaded_at - changed_at > INTERVAL 24 HOUR
