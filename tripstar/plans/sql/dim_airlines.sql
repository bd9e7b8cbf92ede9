-- Airline dimension: MD5 of the id's decimal text, attributes unchanged.
SELECT md5(CAST(airline_id AS VARCHAR)) AS sk_airline_id, airline_id AS nk_airline_id,
       airline_name, country, airline_iata, airline_icao, alias,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM airlines)
