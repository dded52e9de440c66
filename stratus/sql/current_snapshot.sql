-- Snapshot of the newest hourly insert: per city its latest reading fresh at the insert's end.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT date_trunc('hour', max(ingested_at)) AS s FROM r),
c AS (SELECT r.*, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, ingested_at DESC, country DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) AS rn
      FROM r, p WHERE r.ingested_at >= p.s AND r.ingested_at < p.s + INTERVAL 1 HOUR
                  AND r."timestamp" > p.s)
SELECT city, temperature AS current_temp, humidity AS current_humidity, pressure AS current_pressure,
       wind_speed AS current_wind_speed, "timestamp" AS last_updated FROM c WHERE rn = 1
