-- The mart as wired: staging rows grouped by city and UTC date of observation_time.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") AS as_of FROM r),
c AS (SELECT r.*, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) AS rn
      FROM r, p WHERE r."timestamp" >= CAST(CAST(p.as_of AS DATE) - 1 AS TIMESTAMP)),
stg AS (SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed,
               wind_direction, clouds, weather_description, icon, "timestamp" AS observation_time, sunrise, sunset,
               timezone, data_source, ingested_at FROM c WHERE rn = 1),
d AS (SELECT city, CAST(observation_time AS DATE) AS date, avg(temperature) AS avg_temp,
             min(temperature) AS min_temp, max(temperature) AS max_temp, avg(humidity) AS avg_humidity,
             avg(pressure) AS avg_pressure, avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed,
             min(weather_description) AS dominant_condition, CAST(count(*) AS BIGINT) AS observations_count
      FROM stg GROUP BY 1, 2)
SELECT *, CASE WHEN avg_temp < 0 THEN 'Freezing' WHEN avg_temp < 10 THEN 'Cold' WHEN avg_temp < 20 THEN 'Cool'
            WHEN avg_temp < 30 THEN 'Warm' ELSE 'Hot' END AS temperature_category,
       CASE WHEN avg_humidity < 30 THEN 'Dry' WHEN avg_humidity < 60 THEN 'Comfortable' ELSE 'Humid' END AS humidity_category FROM d
