-- Mean temperature per place and date beside the median of the other places within 500 km, where there are three or more.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
f AS (SELECT *, lower(regexp_replace(city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS folded FROM (SELECT DISTINCT city, country FROM r)),
l AS (SELECT city AS location, country, lower(regexp_replace(city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS folded FROM locations),
n AS (SELECT f.city, f.country, location, row_number() OVER (PARTITION BY f.city, f.country ORDER BY location <> f.city, location) AS rk
      FROM f JOIN l ON l.folded = f.folded AND l.country = f.country),
g AS (SELECT r.* REPLACE (location AS city) FROM r JOIN n ON n.city = r.city AND n.country = r.country AND rk = 1
      WHERE temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100),
c AS (SELECT city, country, "timestamp" AS t, temperature, humidity, pressure, wind_speed FROM g
      QUALIFY row_number() OVER (PARTITION BY city, country, "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC) = 1),
o AS (SELECT DISTINCT city, country, radians(latitude) AS lat, radians(longitude) AS lon FROM locations),
d AS (SELECT city, country, CAST(t AS DATE) AS date, lat, lon, avg(temperature) AS temperature FROM c JOIN o USING (city, country) GROUP BY ALL)
SELECT a.city, a.country, a.date, a.temperature, count(*) AS neighbours, median(b.temperature) AS neighbour_temperature,
       a.temperature - median(b.temperature) AS difference
FROM d a JOIN d b ON a.date = b.date AND (a.city <> b.city OR a.country <> b.country)
 AND 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 500
GROUP BY a.city, a.country, a.date, a.temperature HAVING count(*) >= 3
