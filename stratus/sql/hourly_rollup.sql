-- Hourly rollup per city, UTC date and hour; created_at is as_of (the newest reading).
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") AS as_of FROM r)
SELECT city, CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, 0.0::DOUBLE AS total_precipitation,
       avg(wind_speed) AS wind_speed_avg, list_sort(list(DISTINCT weather_description)) AS weather_conditions,
       CAST(count(*) AS BIGINT) AS record_count, any_value(p.as_of) AS created_at
FROM r, p
GROUP BY 1, 2, 3
