-- One row per requested place and time: names as requested, the latest stored row, impossible readings left out.
WITH r AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp", sunrise AT TIME ZONE 'UTC' AS sunrise, sunset AT TIME ZONE 'UTC' AS sunset, ingested_at AT TIME ZONE 'UTC' AS ingested_at) FROM raw_weather),
f AS (SELECT *, lower(regexp_replace(city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS folded FROM (SELECT DISTINCT city, country FROM r)),
l AS (SELECT city AS location, country, lower(regexp_replace(city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS folded FROM locations),
n AS (SELECT f.city, f.country, location, row_number() OVER (PARTITION BY f.city, f.country ORDER BY location <> f.city, location) AS rk
      FROM f JOIN l ON l.folded = f.folded AND l.country = f.country),
g AS (SELECT r.* REPLACE (location AS city) FROM r JOIN n ON n.city = r.city AND n.country = r.country AND rk = 1
      WHERE temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100)
SELECT city, country, latitude, longitude, temperature, feels_like, humidity, pressure, wind_speed, wind_direction, clouds, weather_description, icon, "timestamp", sunrise, sunset, timezone, data_source, ingested_at FROM g
QUALIFY row_number() OVER (PARTITION BY city, country, "timestamp" ORDER BY ingested_at DESC, latitude DESC, longitude DESC, temperature DESC, feels_like DESC, humidity DESC, pressure DESC, wind_speed DESC, wind_direction DESC, clouds DESC, weather_description DESC, icon DESC, sunrise DESC, sunset DESC, timezone DESC, data_source DESC) = 1
