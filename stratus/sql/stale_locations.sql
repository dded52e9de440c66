-- Every requested city with its latest reading, reading count, and no reading in the day before as_of.
WITH r AS (SELECT city, country, "timestamp" AT TIME ZONE 'UTC' AS ts FROM raw_weather),
p AS (SELECT max(ts) AS as_of FROM r),
l AS (SELECT city, country, max(ts) AS last_observation, count(*) AS readings FROM r GROUP BY city, country),
q AS (SELECT DISTINCT city, country FROM locations)
SELECT q.city, q.country, l.last_observation, CAST(coalesce(l.readings, 0) AS BIGINT) AS readings,
       coalesce(l.last_observation <= p.as_of - INTERVAL 1 DAY, true) AS stale
FROM q LEFT JOIN l ON l.city = q.city AND l.country = q.country, p
