-- Every stored row unchanged, with its year-month partition key.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather)
SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed, wind_direction, clouds, weather_description, icon, "timestamp", sunrise, sunset, timezone, data_source, ingested_at, CAST(year("timestamp") * 100 + month("timestamp") AS INTEGER) AS yyyymm FROM r
