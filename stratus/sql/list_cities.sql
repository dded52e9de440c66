-- Distinct city names in code point order.
SELECT DISTINCT city FROM raw_weather ORDER BY city
