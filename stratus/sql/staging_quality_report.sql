-- The six column tests of the staging model.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") AS as_of FROM r),
c AS (SELECT r.*, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) AS rn
      FROM r, p WHERE r."timestamp" >= CAST(CAST(p.as_of AS DATE) - 1 AS TIMESTAMP)),
stg AS (SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
               wind_direction, clouds, weather_description, icon, "timestamp" AS observation_time, sunrise, sunset,
               timezone, data_source, ingested_at FROM c WHERE rn = 1),
f AS (SELECT CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS nn_city,
             CAST(count(*) FILTER (WHERE temperature IS NULL) AS BIGINT) AS nn_temp,
             CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND NOT (temperature > -50 AND temperature < 50)) AS BIGINT) AS rg_temp,
             CAST(count(*) FILTER (WHERE humidity IS NULL) AS BIGINT) AS nn_hum,
             CAST(count(*) FILTER (WHERE humidity IS NOT NULL AND NOT (humidity BETWEEN 0 AND 100)) AS BIGINT) AS rg_hum
      FROM stg),
u AS (SELECT CAST(count(*) AS BIGINT) AS uq FROM (SELECT city FROM stg WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1) x)
SELECT 'not_null' AS rule, 'city' AS column_name, nn_city AS failures, nn_city = 0 AS passed FROM f
UNION ALL SELECT 'unique', 'city', uq, uq = 0 FROM u
UNION ALL SELECT 'not_null', 'temperature', nn_temp, nn_temp = 0 FROM f
UNION ALL SELECT 'in_range', 'temperature', rg_temp, rg_temp = 0 FROM f
UNION ALL SELECT 'not_null', 'humidity', nn_hum, nn_hum = 0 FROM f
UNION ALL SELECT 'in_range', 'humidity', rg_hum, rg_hum = 0 FROM f
