-- Periods in which a city stayed freezing (below 0) or hot (30 and above), by its highest reading per event time.
WITH m AS (SELECT "partition", "offset", decode(value) AS s FROM weather_messages),
v AS (SELECT "partition", "offset", CAST(s AS JSON) AS j FROM m WHERE json_valid(s) AND json_type(CAST(s AS JSON)) = 'OBJECT'),
d AS (SELECT "partition", "offset",
             CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
             CASE WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(j, '$.temperature') AS DOUBLE) END AS temperature,
             CASE WHEN json_type(j, '$.humidity') IN ('UBIGINT', 'BIGINT')
                   AND CAST(json_extract(j, '$.humidity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                  THEN CAST(json_extract(j, '$.humidity') AS INTEGER) END AS humidity,
             CASE WHEN json_type(j, '$.pressure') IN ('UBIGINT', 'BIGINT')
                   AND CAST(json_extract(j, '$.pressure') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                  THEN CAST(json_extract(j, '$.pressure') AS INTEGER) END AS pressure,
             CASE WHEN json_type(j, '$.wind_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(j, '$.wind_speed') AS DOUBLE) END AS wind_speed,
             json_type(j, '$.timestamp') AS ts_type,
             trim(json_extract_string(j, '$.timestamp')) AS ts_text
      FROM v),
parsed AS (SELECT m."partition", m."offset", d.city, d.temperature, d.humidity, d.pressure, d.wind_speed,
             CASE WHEN d.ts_type IN ('UBIGINT', 'BIGINT') THEN make_timestamp(CAST(d.ts_text AS BIGINT) * 1000000)
                  WHEN d.ts_type = 'VARCHAR' THEN
                    CASE WHEN regexp_matches(d.ts_text, '[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)$')
                         THEN TRY_CAST(d.ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                         ELSE TRY_CAST(d.ts_text || '+00:00' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END
             END AS "timestamp"
      FROM m LEFT JOIN d ON d."partition" = m."partition" AND d."offset" = m."offset"),
r AS (SELECT city, "timestamp", max(temperature) AS temperature FROM parsed
      WHERE city IS NOT NULL AND "timestamp" IS NOT NULL AND temperature BETWEEN -50 AND 50 GROUP BY ALL),
k AS (SELECT *, CASE WHEN temperature < 0 THEN 'freezing' WHEN temperature >= 30 THEN 'hot' ELSE 'mild' END AS category,
             lead("timestamp") OVER (PARTITION BY city ORDER BY "timestamp") AS next_at,
             row_number() OVER (PARTITION BY city ORDER BY "timestamp") AS place FROM r),
i AS (SELECT *, place - row_number() OVER (PARTITION BY city, category ORDER BY "timestamp") AS island FROM k)
SELECT city, category, min("timestamp") AS started_at, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at, count(*) AS readings,
       CASE category WHEN 'freezing' THEN min(temperature) ELSE max(temperature) END AS extreme_temperature
FROM i WHERE category <> 'mild' GROUP BY city, category, island
