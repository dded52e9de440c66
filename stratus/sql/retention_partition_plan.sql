-- Per month partition: rows, expired rows and the action, one year past the newest reading.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") + INTERVAL 1 YEAR AS as_of FROM r),
g AS (SELECT CAST(year("timestamp") * 100 + month("timestamp") AS INTEGER) AS yyyymm,
             CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE NOT (r."timestamp" + INTERVAL 2 YEAR > p.as_of)) AS BIGINT) AS expired
      FROM r, p GROUP BY 1)
SELECT yyyymm, rows, expired,
       CASE WHEN expired = rows THEN 'drop' WHEN expired = 0 THEN 'keep' ELSE 'rewrite' END AS action
FROM g
