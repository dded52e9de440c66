-- Per topic partition: records, records with decoded city and event time, and resends of an earlier record.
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
k AS (SELECT * FROM parsed WHERE city IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT arg_min("partition", ("partition", "offset")) AS p
      FROM k GROUP BY city, temperature, humidity, pressure, wind_speed, "timestamp"),
firsts AS (SELECT p AS "partition", count(*) AS firsts FROM f GROUP BY p),
decoded AS (SELECT "partition", count(*) AS decoded FROM k GROUP BY "partition"),
records AS (SELECT "partition", count(*) AS records FROM parsed GROUP BY "partition")
SELECT r."partition", CAST(r.records AS BIGINT) AS records, CAST(coalesce(d.decoded, 0) AS BIGINT) AS decoded,
       CAST(coalesce(d.decoded, 0) - coalesce(f.firsts, 0) AS BIGINT) AS replays
FROM records r LEFT JOIN decoded d ON d."partition" = r."partition" LEFT JOIN firsts f ON f."partition" = r."partition"
