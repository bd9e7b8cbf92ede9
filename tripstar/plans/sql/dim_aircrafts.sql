-- Aircraft dimension: MD5 of the text key, attributes unchanged.
SELECT md5(aircraft_id) AS sk_aircraft_id, aircraft_id AS nk_aircraft_id,
       aircraft_name, aircraft_iata, aircraft_icao,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM aircrafts)
