-- Latest reading ever stored of the city with the most readings (ties: smallest name).
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
b AS (SELECT city FROM r GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
c AS (SELECT r.*, row_number() OVER (PARTITION BY r.city ORDER BY "timestamp" DESC, ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) AS rn
      FROM r WHERE r.city = (SELECT city FROM b))
SELECT city, temperature, feels_like, humidity, pressure, wind_speed, weather_description, "timestamp" AS observation_time, sunrise, sunset FROM c WHERE rn = 1
