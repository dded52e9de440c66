-- Values at each full UTC hour on the line between a place's clean readings around it, at most six hours apart.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
f AS (SELECT *, lower(regexp_replace(city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS folded FROM (SELECT DISTINCT city, country FROM r)),
l AS (SELECT city AS location, country, lower(regexp_replace(city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS folded FROM locations),
n AS (SELECT f.city, f.country, location, row_number() OVER (PARTITION BY f.city, f.country ORDER BY location <> f.city, location) AS rk
      FROM f JOIN l ON l.folded = f.folded AND l.country = f.country),
g AS (SELECT r.* REPLACE (location AS city) FROM r JOIN n ON n.city = r.city AND n.country = r.country AND rk = 1
      WHERE temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100),
c AS (SELECT city, country, "timestamp" AS t, temperature, humidity, pressure, wind_speed FROM g
      QUALIFY row_number() OVER (PARTITION BY city, country, "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC) = 1),
p AS (SELECT *, lead(t) OVER w AS t2, lead(temperature) OVER w AS temperature2, lead(humidity) OVER w AS humidity2,
             lead(pressure) OVER w AS pressure2, lead(wind_speed) OVER w AS wind_speed2
      FROM c WINDOW w AS (PARTITION BY city, country ORDER BY t)),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', t) + INTERVAL 1 HOUR, t2 - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
      FROM p WHERE t2 - t <= INTERVAL 6 HOUR),
s AS (SELECT *, (epoch_us(hour) - epoch_us(t)) / (epoch_us(t2) - epoch_us(t)) AS share FROM h)
SELECT city, country, hour, temperature + share * (temperature2 - temperature) AS temperature, humidity + share * (humidity2 - humidity) AS humidity,
       pressure + share * (pressure2 - pressure) AS pressure, wind_speed + share * (wind_speed2 - wind_speed) AS wind_speed,
       (epoch_us(t2) - epoch_us(t)) / 1e6 AS gap_seconds FROM s
UNION ALL
SELECT city, country, t, temperature, humidity::DOUBLE, pressure::DOUBLE, wind_speed, 0.0 FROM c WHERE date_trunc('hour', t) = t
