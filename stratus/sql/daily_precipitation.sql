-- Rain and snow per requested place and UTC date, one response counting for each hour of its reading.
WITH v AS (SELECT response_id, CAST(body AS JSON) AS j FROM weather_responses
           WHERE status = 200 AND json_valid(body)),
t AS (SELECT response_id, j, json_type(j) = 'OBJECT' AS is_object,
             json_type(j, '$.weather') AS weather_type,
             CASE WHEN json_type(j, '$.weather') = 'ARRAY' THEN json_array_length(j, '$.weather') END AS weather_len,
             (json_type(j, '$.coord.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              AND json_type(j, '$.coord.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              AND json_type(j, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              AND json_type(j, '$.main.feels_like') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              AND json_type(j, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              AND json_type(j, '$.main.humidity') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.main.humidity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              AND json_type(j, '$.main.pressure') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.main.pressure') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              AND json_type(j, '$.clouds.all') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.clouds.all') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              AND json_type(j, '$.timezone') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.timezone') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              AND json_type(j, '$.dt') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.dt') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
              AND json_type(j, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.sys.sunrise') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
              AND json_type(j, '$.sys.sunset') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(j, '$.sys.sunset') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
              AND json_type(j, '$.weather[0].description') = 'VARCHAR'
              AND json_type(j, '$.weather[0].icon') = 'VARCHAR') AS complete
      FROM v),
c AS (SELECT w.response_id, w.city, w.country, w.status, w.fetched_at AT TIME ZONE 'UTC' AS fetched_at, t.j,
             CASE WHEN w.status IS NULL OR w.status <> 200 THEN 'http_error'
                  WHEN t.response_id IS NULL OR NOT t.is_object THEN 'invalid_json'
                  WHEN t.weather_type = 'ARRAY' AND t.weather_len = 0 THEN 'empty_weather'
                  WHEN NOT coalesce(t.complete, false) THEN 'missing_field' END AS reject_reason
      FROM weather_responses w LEFT JOIN t ON t.response_id = w.response_id),
r AS (SELECT city, country, make_timestamp(CAST(json_extract(j, '$.dt') AS BIGINT) * 1000000) AS t,
             CASE WHEN json_type(j, '$.rain."1h"') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(j, '$.rain."1h"') AS DOUBLE) ELSE 0 END AS rain,
             CASE WHEN json_type(j, '$.snow."1h"') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(j, '$.snow."1h"') AS DOUBLE) ELSE 0 END AS snow
      FROM c WHERE reject_reason IS NULL),
h AS (SELECT *, row_number() OVER (PARTITION BY city, country, date_trunc('hour', t)
                                   ORDER BY t DESC, rain DESC, snow DESC) AS rk FROM r)
SELECT city, country, CAST(t AS DATE) AS date, count(*) AS hours_observed, sum(rain) AS rain, sum(snow) AS snow,
       sum(rain) + sum(snow) AS total_precipitation
FROM h WHERE rk = 1 GROUP BY ALL
