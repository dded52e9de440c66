-- Every reading with Fahrenheit temperature, daytime flag and temperature class.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather)
SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
       wind_direction, clouds, weather_description, icon, "timestamp", sunrise, sunset, timezone, data_source,
       temperature * 9 / 5 + 32 AS temperature_f,
       coalesce("timestamp" > sunrise AND "timestamp" < sunset, false) AS is_daytime,
       CASE WHEN temperature < 0 THEN 'freezing' WHEN temperature < 10 THEN 'cold'
            WHEN temperature < 20 THEN 'cool' WHEN temperature < 30 THEN 'warm' ELSE 'hot' END AS temp_category
FROM r
