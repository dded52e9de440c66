-- Daily history table; updated_at is as_of (the newest reading).
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
m AS (SELECT city, d, weather_description AS w,
             row_number() OVER (PARTITION BY city, d ORDER BY count(*) DESC, weather_description ASC) AS rk
      FROM (SELECT city, CAST("timestamp" AS DATE) AS d, weather_description FROM r) x
      GROUP BY city, d, weather_description),
p AS (SELECT max("timestamp") AS as_of FROM r),
d AS (SELECT city, CAST("timestamp" AS DATE) AS date, avg(temperature) AS avg_temp,
             min(temperature) AS min_temp, max(temperature) AS max_temp, 0.0::DOUBLE AS total_precipitation,
             avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed,
             min(sunrise) AS sunrise_time, max(sunset) AS sunset_time,
             CAST(max(CASE WHEN contains(weather_description, 'rain') THEN 1 ELSE 0 END) AS INTEGER) AS days_with_rain,
             CAST(max(CASE WHEN contains(weather_description, 'snow') THEN 1 ELSE 0 END) AS INTEGER) AS days_with_snow,
             CAST(max(CASE WHEN contains(weather_description, 'storm') THEN 1 ELSE 0 END) AS INTEGER) AS days_with_storm
      FROM r GROUP BY 1, 2)
SELECT d.city, d.date, avg_temp, min_temp, max_temp, total_precipitation, avg_humidity, avg_wind_speed,
       sunrise_time, sunset_time, m.w AS weather_conditions, days_with_rain, days_with_snow, days_with_storm,
       p.as_of AS updated_at
FROM d JOIN m ON m.city = d.city AND m.d = d.date AND m.rk = 1, p
