-- Stored city names that differ only in case, padding, ё/е or no-break spaces, by folded name.
WITH n AS (SELECT city, count(*) AS c FROM raw_weather GROUP BY city),
f AS (SELECT translate(lower(trim(replace(city, chr(160), ' '))), 'ё', 'е') AS normalized_city, city, c FROM n)
SELECT normalized_city, list_sort(list(city)) AS variants, CAST(sum(c) AS BIGINT) AS readings
FROM f GROUP BY normalized_city HAVING count(*) > 1
