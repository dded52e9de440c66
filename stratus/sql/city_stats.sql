-- Thirty-day statistics (mean rounded half up exactly, on decimal sums) of the busiest city.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
p AS (SELECT max("timestamp") AS as_of FROM r),
b AS (SELECT city FROM r GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
s AS (SELECT r.city, CAST(r."timestamp" AS DATE) AS d, r.temperature, contains(r.weather_description, 'rain') AS rainy
      FROM r, p WHERE r."timestamp" > p.as_of - INTERVAL 30 DAY),
e AS (SELECT city, d, temperature,
             row_number() OVER (PARTITION BY city ORDER BY temperature ASC, d ASC) AS cold_rank,
             row_number() OVER (PARTITION BY city ORDER BY temperature DESC, d ASC) AS warm_rank FROM s)
SELECT s.city,
       CAST(count(DISTINCT s.d) AS BIGINT) AS days_analyzed,
       CAST((CAST(sum(CAST(s.temperature AS DECIMAL(20, 10))) * 10000000000 AS HUGEINT) * 200 + count(*) * 10000000000)
            // (2 * count(*) * 10000000000)
            - CASE WHEN (CAST(sum(CAST(s.temperature AS DECIMAL(20, 10))) * 10000000000 AS HUGEINT) * 200 + count(*) * 10000000000) < 0
                    AND (CAST(sum(CAST(s.temperature AS DECIMAL(20, 10))) * 10000000000 AS HUGEINT) * 200 + count(*) * 10000000000)
                        % (2 * count(*) * 10000000000) <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 100 AS avg_temperature,
       (SELECT e.d FROM e WHERE e.city = s.city AND e.cold_rank = 1) AS coldest_day,
       (SELECT e.d FROM e WHERE e.city = s.city AND e.warm_rank = 1) AS warmest_day,
       CAST(count(*) FILTER (WHERE s.rainy) AS BIGINT) AS rainy_days,
       CAST(count(DISTINCT s.d) FILTER (WHERE s.rainy) AS BIGINT) AS distinct_rainy_days
FROM s
WHERE s.city = (SELECT city FROM b)
GROUP BY s.city
