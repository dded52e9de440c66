-- Daily mart over all readings; dominant condition is the most frequent, smallest on ties.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
m AS (SELECT city, d, weather_description AS w,
             row_number() OVER (PARTITION BY city, d ORDER BY count(*) DESC, weather_description ASC) AS rk
      FROM (SELECT city, CAST("timestamp" AS DATE) AS d, weather_description FROM r) x
      GROUP BY city, d, weather_description),
d AS (SELECT city, CAST("timestamp" AS DATE) AS date, avg(temperature) AS avg_temp,
             min(temperature) AS min_temp, max(temperature) AS max_temp, avg(humidity) AS avg_humidity,
             avg(pressure) AS avg_pressure, avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed,
             CAST(count(*) AS BIGINT) AS observations_count
      FROM r GROUP BY 1, 2)
SELECT d.city, d.date, avg_temp, min_temp, max_temp, avg_humidity, avg_pressure, avg_wind_speed, max_wind_speed,
       m.w AS dominant_condition, observations_count, CASE WHEN avg_temp < 0 THEN 'Freezing' WHEN avg_temp < 10 THEN 'Cold' WHEN avg_temp < 20 THEN 'Cool'
            WHEN avg_temp < 30 THEN 'Warm' ELSE 'Hot' END AS temperature_category,
       CASE WHEN avg_humidity < 30 THEN 'Dry' WHEN avg_humidity < 60 THEN 'Comfortable' ELSE 'Humid' END AS humidity_category
FROM d JOIN m ON m.city = d.city AND m.d = d.date AND m.rk = 1
