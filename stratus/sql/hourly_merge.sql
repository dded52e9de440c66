-- Merged per-insert rollups equal the rollup of all rows; created_at is the latest insert's hour end.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather)
SELECT city, CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, 0.0::DOUBLE AS total_precipitation,
       avg(wind_speed) AS wind_speed_avg, list_sort(list(DISTINCT weather_description)) AS weather_conditions,
       CAST(count(*) AS BIGINT) AS record_count,
       date_trunc('hour', max(ingested_at)) + INTERVAL 1 HOUR AS created_at
FROM r
GROUP BY 1, 2, 3
