-- (city, event time) keys stored more than once, with copies and distinct versions.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
v AS (SELECT city, "timestamp", ingested_at, count(*) AS n FROM r
      GROUP BY city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
               wind_direction, clouds, weather_description, icon, "timestamp", sunrise, sunset, timezone,
               data_source, ingested_at)
SELECT city, "timestamp", CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v
GROUP BY city, "timestamp"
HAVING sum(n) > 1
