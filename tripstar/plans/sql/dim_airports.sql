-- Airport dimension: MD5 of the id's decimal text, coordinates unchanged.
SELECT md5(CAST(airport_id AS VARCHAR)) AS sk_airport_id, airport_id AS nk_airport_id,
       airport_name, city, latitude, longitude,
       CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS created_at, CAST(CAST(now() AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS updated_at
FROM (SELECT DISTINCT * FROM airports)
