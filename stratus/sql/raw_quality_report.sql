-- The ingest rules over every stored row.
WITH f AS (
  SELECT CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS f_city,
         CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND NOT (temperature BETWEEN -50 AND 50)) AS BIGINT) AS f_temp,
         CAST(count(*) FILTER (WHERE humidity IS NOT NULL AND NOT (humidity BETWEEN 0 AND 100)) AS BIGINT) AS f_hum
  FROM raw_weather)
SELECT 'not_null' AS rule, 'city' AS column_name, f_city AS failures, f_city = 0 AS passed FROM f
UNION ALL SELECT 'in_range', 'temperature', f_temp, f_temp = 0 FROM f
UNION ALL SELECT 'in_range', 'humidity', f_hum, f_hum = 0 FROM f
