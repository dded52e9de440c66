-- Rows whose event time plus two years is after as_of, one year past the newest reading.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") + INTERVAL 1 YEAR AS as_of FROM r)
SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed, wind_direction, clouds, weather_description, icon, "timestamp", sunrise, sunset, timezone, data_source, ingested_at FROM r, p WHERE r."timestamp" + INTERVAL 2 YEAR > p.as_of
