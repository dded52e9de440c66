-- The newest poll run ingested: its good rows if the run passes the gate, written at the run's end.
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
g AS (SELECT response_id, fetched_at, date_trunc('hour', fetched_at) AS run_hour, city, country,
             CAST(json_extract(j, '$.coord.lat') AS DOUBLE) AS latitude,
             CAST(json_extract(j, '$.coord.lon') AS DOUBLE) AS longitude,
             CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS temperature,
             CAST(json_extract(j, '$.main.feels_like') AS DOUBLE) AS feels_like,
             CAST(json_extract(j, '$.main.humidity') AS INTEGER) AS humidity,
             CAST(json_extract(j, '$.main.pressure') AS INTEGER) AS pressure,
             CAST(json_extract(j, '$.wind.speed') AS DOUBLE) AS wind_speed,
             CASE WHEN json_type(j, '$.wind.deg') IN ('UBIGINT', 'BIGINT')
                   AND CAST(json_extract(j, '$.wind.deg') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                  THEN CAST(json_extract(j, '$.wind.deg') AS INTEGER) ELSE 0 END AS wind_direction,
             CAST(json_extract(j, '$.clouds.all') AS INTEGER) AS clouds,
             json_extract_string(j, '$.weather[0].description') AS weather_description,
             json_extract_string(j, '$.weather[0].icon') AS icon,
             make_timestamp(CAST(json_extract(j, '$.dt') AS BIGINT) * 1000000) AS "timestamp",
             make_timestamp(CAST(json_extract(j, '$.sys.sunrise') AS BIGINT) * 1000000) AS sunrise,
             make_timestamp(CAST(json_extract(j, '$.sys.sunset') AS BIGINT) * 1000000) AS sunset,
             CAST(json_extract(j, '$.timezone') AS INTEGER) AS timezone,
             'openweathermap' AS data_source
      FROM c WHERE reject_reason IS NULL),
runs AS (SELECT date_trunc('hour', c.fetched_at) AS run_hour,
                CAST(count(*) AS BIGINT) AS responses,
                CAST(count(*) FILTER (WHERE c.reject_reason IS NULL) AS BIGINT) AS good,
                CAST(count(*) FILTER (WHERE c.reject_reason IS NOT NULL) AS BIGINT) AS rejected
         FROM c GROUP BY 1),
fails AS (SELECT run_hour,
                 CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS f_city,
                 CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND NOT (temperature BETWEEN -50 AND 50)) AS BIGINT) AS f_temp,
                 CAST(count(*) FILTER (WHERE humidity IS NOT NULL AND NOT (humidity BETWEEN 0 AND 100)) AS BIGINT) AS f_hum
          FROM g GROUP BY 1),
rep AS (SELECT runs.*, list_sort(list_filter([CASE WHEN f_city > 0 THEN 'not_null:city' END,
                                              CASE WHEN f_temp > 0 THEN 'in_range:temperature' END,
                                              CASE WHEN f_hum > 0 THEN 'in_range:humidity' END],
                                             lambda x: x IS NOT NULL)) AS failed_rules
        FROM runs LEFT JOIN fails USING (run_hour)),
p AS (SELECT max(run_hour) AS h FROM runs)
SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed, wind_direction, clouds, weather_description, icon, "timestamp", sunrise, sunset, timezone, data_source, p.h + INTERVAL 1 HOUR AS ingested_at
FROM g, p, rep
WHERE g.run_hour = p.h AND rep.run_hour = p.h AND len(rep.failed_rules) = 0
