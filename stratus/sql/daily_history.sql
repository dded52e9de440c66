-- Daily history of the busiest city over [as_of date - 30 days, as_of date], by date.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT CAST(max("timestamp") AS DATE) AS d FROM r),
b AS (SELECT city FROM r GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT CAST(r."timestamp" AS DATE) AS date, avg(temperature) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(humidity) AS avg_humidity, 0.0::DOUBLE AS total_precipitation
FROM r, p
WHERE r.city = (SELECT city FROM b)
  AND CAST(r."timestamp" AS DATE) BETWEEN p.d - 30 AND p.d
GROUP BY 1 ORDER BY 1
