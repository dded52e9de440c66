-- Per city the newest snapshot among those of every hourly insert (ties: latest insert).
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
c AS (SELECT r.*, date_trunc('hour', ingested_at) AS h,
             row_number() OVER (PARTITION BY date_trunc('hour', ingested_at), city ORDER BY "timestamp" DESC, ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) AS rn
      FROM r WHERE r."timestamp" > date_trunc('hour', ingested_at)),
s AS (SELECT h, city, temperature AS current_temp, humidity AS current_humidity, pressure AS current_pressure,
       wind_speed AS current_wind_speed, "timestamp" AS last_updated FROM c WHERE rn = 1),
b AS (SELECT s.*, row_number() OVER (PARTITION BY city ORDER BY last_updated DESC, h DESC) AS rk FROM s)
SELECT city, current_temp, current_humidity, current_pressure, current_wind_speed, last_updated FROM b WHERE rk = 1
