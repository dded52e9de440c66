-- Latest reading of every city with a reading after as_of - 1 hour; as_of is the newest reading.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") AS as_of FROM r),
c AS (SELECT r.*, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) AS rn
      FROM r, p WHERE r."timestamp" > p.as_of - INTERVAL 1 HOUR)
SELECT city, temperature, feels_like, humidity, pressure, wind_speed, weather_description, "timestamp" AS observation_time, sunrise, sunset FROM c WHERE rn = 1
